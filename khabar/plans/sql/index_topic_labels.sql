-- Training topics numbered by falling frequency, ties by name.
WITH t AS (SELECT topic FROM topic_corpus
           WHERE title IS NOT NULL AND ('0x' || substr(md5('42:' || title), 1, 8))::BIGINT % 100 < 80),
c AS (SELECT topic, count(*)::BIGINT AS n FROM t GROUP BY topic)
SELECT topic, n, (row_number() OVER (ORDER BY n DESC, topic) - 1)::INTEGER AS label FROM c
