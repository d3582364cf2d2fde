-- One row per record key with its number of copies.
SELECT topic AS source, "partition", "offset", any_value(timestamp AT TIME ZONE 'UTC') AS ts,
       any_value(value) AS value, count(*)::BIGINT AS copies
FROM headline_messages GROUP BY ALL
