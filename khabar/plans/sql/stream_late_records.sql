-- Records more than two hours behind the latest earlier-offset time of their partition.
WITH r AS (SELECT DISTINCT topic AS source, "partition", "offset", timestamp AT TIME ZONE 'UTC' AS ts FROM headline_messages),
p AS (SELECT *, max(ts) OVER (PARTITION BY source, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT source, "partition", "offset", ts, (floor(epoch_us(prev - ts) / 1000000))::BIGINT AS lag_seconds
FROM p WHERE epoch_us(prev - ts) > 7200000000
