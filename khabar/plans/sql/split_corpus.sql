-- 80/20 split by the MD5 of '42:' || title.
SELECT row_id, (('0x' || substr(md5('42:' || title), 1, 8))::BIGINT % 100)::INTEGER AS bucket,
       CASE WHEN ('0x' || substr(md5('42:' || title), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS side
FROM topic_corpus WHERE title IS NOT NULL
