-- Titled records with their UTC day.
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
  FROM j)
SELECT source, CAST(ts AS DATE) AS day, "partition", "offset", ts, title, link FROM h WHERE title IS NOT NULL AND length(title) > 0
