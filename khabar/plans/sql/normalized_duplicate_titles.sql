-- Normalized titles shared by two or more raw spellings.
WITH t AS (SELECT title, topic, trim(regexp_replace(
    regexp_replace(
      translate(regexp_replace(title, '[\x{064B}-\x{0652}\x{0670}\x{0640}]', '', 'g'),
                'آأإٱىة٠١٢٣٤٥٦٧٨٩', 'اااايه0123456789'),
      '\pP', ' ', 'g'),
    '[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS norm_title FROM topic_corpus WHERE title IS NOT NULL)
SELECT norm_title, count(*)::BIGINT AS rows, count(DISTINCT title)::BIGINT AS raw_forms, count(DISTINCT topic)::BIGINT AS topics
FROM t GROUP BY norm_title HAVING count(DISTINCT title) >= 2
