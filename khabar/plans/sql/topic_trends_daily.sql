-- Rows per topic per UTC day of crawl.
SELECT date_trunc('day', crawled_at AT TIME ZONE 'UTC') AS window_start, topic, count(*)::BIGINT AS n
FROM topic_corpus GROUP BY ALL
