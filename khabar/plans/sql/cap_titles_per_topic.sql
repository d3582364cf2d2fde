-- First 500 rows per topic by crawl time, then row_id.
SELECT row_id, topic, rank::INTEGER AS rank, title FROM (
  SELECT row_id, topic, title, row_number() OVER (PARTITION BY topic ORDER BY crawled_at, row_id) AS rank
  FROM topic_corpus) WHERE rank <= 500
