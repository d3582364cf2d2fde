-- Day-over-day change per code over its reported days.
WITH d AS (
  SELECT doc_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, try_cast(body AS JSON) AS o
  FROM feed_documents WHERE json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'),
f AS (
  SELECT doc_id, fetched_at, json_extract_string(p, '$.day') AS day, json_extract_string(p, '$.value') AS value,
         json_extract_string(o, '$.meta.code') AS code, json_extract_string(o, '$.meta.name') AS name,
         json_extract_string(o, '$.meta.house') AS house, json_extract_string(o, '$.meta.category') AS category,
         json_extract_string(o, '$.meta.currency') AS currency
  FROM d, unnest(CASE WHEN json_type(o, '$.data') = 'ARRAY' THEN json_extract(o, '$.data[*]') END) AS u(p)),
v AS (
  SELECT *, try_strptime(day, '%d-%m-%Y')::DATE AS date, value::DOUBLE AS num FROM f
  WHERE code IS NOT NULL AND regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND try_strptime(day, '%d-%m-%Y') IS NOT NULL),
d1 AS (SELECT code, date AS day, arg_max(num, (fetched_at, doc_id)) AS value FROM v GROUP BY code, date),
d2 AS (SELECT *, lag(day) OVER w AS prev_day, lag(value) OVER w AS prev_value FROM d1 WINDOW w AS (PARTITION BY code ORDER BY day))
SELECT code, day, value, prev_day, prev_value,
       CASE WHEN prev_day IS NOT NULL AND prev_value <> 0 THEN value / prev_value - 1 END AS change FROM d2
