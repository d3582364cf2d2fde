-- Stripped titles published under two or more sources.
WITH d AS (
  SELECT topic AS source, "partition", "offset", timestamp AT TIME ZONE 'UTC' AS ts, value,
         try(decode(value)) AS s
  FROM (SELECT DISTINCT * FROM headline_messages)),
j AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(try_cast(s AS JSON)) = 'OBJECT' THEN try_cast(s AS JSON) END AS o,
         (value IS NOT NULL AND octet_length(value) > 0
          AND NOT coalesce(json_valid(s) AND json_type(try_cast(s AS JSON)) = 'OBJECT', false)) AS corrupt
  FROM d),
h AS (
  SELECT source, "partition", "offset", ts, value, corrupt,
         json_extract_string(o, '$.title') AS title, json_extract_string(o, '$.link') AS link
  FROM j),
t AS (SELECT source, ts, regexp_replace(title, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title FROM h WHERE title IS NOT NULL AND length(title) > 0)
SELECT title, count(DISTINCT source)::BIGINT AS n_sources, count(*)::BIGINT AS records, min(ts) AS first_ts,
       list_sort(list(DISTINCT source)) AS sources
FROM t GROUP BY title HAVING count(DISTINCT source) >= 2
