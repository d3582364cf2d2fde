-- Runs of sightings of each headline; more than 90 minutes without one start the next.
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
r AS (
  SELECT source, title, ts, ts - lag(ts) OVER (PARTITION BY source, title ORDER BY ts) > INTERVAL 90 MINUTE AS starts
  FROM h WHERE title IS NOT NULL AND length(title) > 0),
n AS (
  SELECT *, 1 + coalesce(sum(starts::INT) OVER (PARTITION BY source, title ORDER BY ts), 0) AS run_no FROM r)
SELECT source, title, run_no::BIGINT AS run_no, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS sightings
FROM n GROUP BY source, title, run_no
