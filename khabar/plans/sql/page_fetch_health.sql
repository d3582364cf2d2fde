-- Fetches per site and UTC day, successful ones being status 200 with html.
SELECT site_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS fetches,
       count(*) FILTER (WHERE status = 200 AND length(html) > 0)::BIGINT AS ok,
       (count(*) - count(*) FILTER (WHERE status = 200 AND length(html) > 0))::BIGINT AS failed,
       count(*) FILTER (WHERE status = 200 AND length(html) > 0) / count(*)::DOUBLE AS ok_share
FROM web_pages GROUP BY ALL
