-- Versions of each article's title: a record whose title differs from the one before starts the next.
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
t AS (
  SELECT source, "partition", "offset", ts, regexp_replace(regexp_replace(title, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS title,
         CASE WHEN home_url IS NOT NULL AND link LIKE '/%' AND link NOT LIKE '//%' THEN home_url || substr(link, 2) ELSE link END AS url
  FROM h LEFT JOIN news_sites ON channel = source WHERE length(link) > 0),
c AS (
  SELECT *, lag(title) OVER (PARTITION BY source, url ORDER BY ts, "partition", "offset") AS before FROM t WHERE length(title) > 0),
v AS (SELECT * FROM c WHERE before IS DISTINCT FROM title)
SELECT source, url, row_number() OVER w AS version, title, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY source, url ORDER BY ts, "partition", "offset")
