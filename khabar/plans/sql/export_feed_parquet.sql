-- One row per data point with the document's meta fields.
WITH d AS (
  SELECT doc_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, try_cast(body AS JSON) AS o
  FROM feed_documents WHERE json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'),
f AS (
  SELECT doc_id, fetched_at, json_extract_string(p, '$.day') AS day, json_extract_string(p, '$.value') AS value,
         json_extract_string(o, '$.meta.code') AS code, json_extract_string(o, '$.meta.name') AS name,
         json_extract_string(o, '$.meta.house') AS house, json_extract_string(o, '$.meta.category') AS category,
         json_extract_string(o, '$.meta.currency') AS currency
  FROM d, unnest(CASE WHEN json_type(o, '$.data') = 'ARRAY' THEN json_extract(o, '$.data[*]') END) AS u(p))
SELECT doc_id, day, value, code, name, house, category, currency FROM f
