-- Titles filed under 'sport', ranked by row_id.
SELECT row_id, row_number() OVER (ORDER BY row_id)::BIGINT AS seq, title FROM topic_corpus WHERE topic = 'sport'
