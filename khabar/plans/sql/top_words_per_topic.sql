-- The 20 most frequent non-empty, non-stop terms of each topic.
WITH t AS (SELECT topic, CASE WHEN title = '' THEN ['']
              WHEN regexp_replace(title, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(lower(regexp_replace(title, '[ \t\n\x0B\f\r]+$', '')), '[ \t\n\x0B\f\r]') END AS tokens FROM topic_corpus WHERE title IS NOT NULL),
s AS (SELECT coalesce((SELECT list(DISTINCT lower(word)) FROM stop_words WHERE word IS NOT NULL), []::VARCHAR[]) AS words),
w AS (SELECT topic, unnest(list_filter(tokens, lambda x: NOT list_contains(s.words, lower(x)) AND x <> '')) AS term FROM t, s),
c AS (SELECT topic, term, count(*)::BIGINT AS n FROM w GROUP BY ALL)
SELECT topic, term, n, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, term) AS rank FROM c) WHERE rank <= 20
