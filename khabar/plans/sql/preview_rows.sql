-- The 20 smallest row_ids with title and topic.
SELECT row_id, title, topic FROM topic_corpus ORDER BY row_id LIMIT 20
