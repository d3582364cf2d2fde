-- Share of each topic within each site's rows.
WITH c AS (SELECT k.site_id, t.topic, count(*)::BIGINT AS n
           FROM topic_corpus t JOIN categories k USING (category_id) GROUP BY ALL)
SELECT site_id, topic, n, n / sum(n) OVER (PARTITION BY site_id) AS share FROM c
