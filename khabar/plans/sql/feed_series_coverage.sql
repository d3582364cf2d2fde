-- Per code: valid day span, days and documents, and bad points.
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
b AS (SELECT code, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false))::BIGINT AS bad_points
      FROM f WHERE code IS NOT NULL GROUP BY code)
SELECT code, min(date) AS first_day, max(date) AS last_day, count(DISTINCT date)::BIGINT AS days,
       count(DISTINCT doc_id)::BIGINT AS docs, any_value(b.bad_points) AS bad_points
FROM v JOIN b USING (code) GROUP BY code
