-- Tokens without stop words, compared ignoring case; order, repeats and empty tokens kept.
WITH t AS (SELECT row_id, CASE WHEN title = '' THEN ['']
              WHEN regexp_replace(title, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(lower(regexp_replace(title, '[ \t\n\x0B\f\r]+$', '')), '[ \t\n\x0B\f\r]') END AS tokens FROM topic_corpus WHERE title IS NOT NULL),
s AS (SELECT coalesce((SELECT list(DISTINCT lower(word)) FROM stop_words WHERE word IS NOT NULL), []::VARCHAR[]) AS words)
SELECT row_id, list_filter(tokens, lambda x: NOT list_contains(s.words, lower(x))) AS filtered FROM t, s
