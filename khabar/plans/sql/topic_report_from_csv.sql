-- Topic shares (4 decimals) and the number of rows filed under 'sport'.
SELECT topic, count(*)::BIGINT AS n, round(count(*) / (SELECT count(*) FROM topic_corpus)::DOUBLE, 4) AS share,
       (SELECT count(*) FROM topic_corpus WHERE topic = 'sport')::BIGINT AS titles_for_selected
FROM topic_corpus GROUP BY topic
