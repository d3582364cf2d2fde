-- Stripped titles (placeholder excluded) under two or more topics.
WITH t AS (
  SELECT topic, regexp_replace(title, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title
  FROM topic_corpus WHERE title IS NOT NULL)
SELECT title, list_sort(list(DISTINCT topic)) AS topics, count(*)::BIGINT AS rows
FROM t WHERE title <> 'No title' GROUP BY title HAVING count(DISTINCT topic) >= 2
