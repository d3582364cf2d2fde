-- Per topic: tokens before filtering, tokens removed, removed share.
WITH t AS (SELECT topic, CASE WHEN title = '' THEN ['']
              WHEN regexp_replace(title, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(lower(regexp_replace(title, '[ \t\n\x0B\f\r]+$', '')), '[ \t\n\x0B\f\r]') END AS tokens FROM topic_corpus WHERE title IS NOT NULL),
s AS (SELECT coalesce((SELECT list(DISTINCT lower(word)) FROM stop_words WHERE word IS NOT NULL), []::VARCHAR[]) AS words),
c AS (SELECT topic, len(tokens) AS n, len(list_filter(tokens, lambda x: list_contains(s.words, lower(x)))) AS r FROM t, s)
SELECT topic, sum(n)::BIGINT AS tokens, sum(r)::BIGINT AS removed,
       CASE WHEN sum(n) > 0 THEN sum(r) / sum(n)::DOUBLE END AS removed_share
FROM c GROUP BY topic
