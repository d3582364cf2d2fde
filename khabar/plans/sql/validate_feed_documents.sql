-- Per response: parses as a JSON object, carries a meta object, data points, bad values, ok.
WITH d AS (
  SELECT doc_id, http_status,
         coalesce(json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS is_object,
         try_cast(body AS JSON) AS j
  FROM feed_documents),
e AS (
  SELECT *, CASE WHEN is_object THEN coalesce(json_type(j, '$.meta') = 'OBJECT', false) ELSE false END AS has_meta,
         CASE WHEN NOT is_object THEN NULL
              WHEN json_type(j, '$.data') = 'ARRAY' THEN json_array_length(j, '$.data')::INTEGER
              ELSE 0 END AS n_points,
         CASE WHEN NOT is_object THEN NULL
              WHEN json_type(j, '$.data') = 'ARRAY' THEN len(list_filter(json_extract(j, '$.data[*]'),
                   lambda p: NOT coalesce(regexp_full_match(json_extract_string(p, '$.value'),
                                                           '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)))::INTEGER
              ELSE 0 END AS bad_values
  FROM d)
SELECT doc_id, http_status, is_object, has_meta, n_points, bad_values,
       coalesce(http_status = 200 AND has_meta AND n_points > 0, false) AS ok
FROM e
