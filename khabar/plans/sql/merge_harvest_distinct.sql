-- One row per (stripped title, topic): the earliest crawled, with the group size.
WITH t AS (
  SELECT row_id, crawled_at, topic,
         regexp_replace(title, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title
  FROM topic_corpus WHERE title IS NOT NULL)
SELECT arg_min(row_id, (crawled_at, row_id)) AS row_id, title, topic, count(*)::BIGINT AS copies
FROM t GROUP BY title, topic
