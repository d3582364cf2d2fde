-- Rows per topic and share of all rows.
SELECT topic, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM topic_corpus)::DOUBLE AS share
FROM topic_corpus GROUP BY topic
