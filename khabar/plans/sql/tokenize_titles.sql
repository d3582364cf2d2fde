-- Lower-cased titles split on each single white-space character; trailing empty tokens dropped.
SELECT row_id, CASE WHEN title = '' THEN ['']
              WHEN regexp_replace(title, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(lower(regexp_replace(title, '[ \t\n\x0B\f\r]+$', '')), '[ \t\n\x0B\f\r]') END AS tokens
FROM topic_corpus WHERE title IS NOT NULL
