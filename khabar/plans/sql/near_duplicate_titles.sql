-- All pairs of distinct normalized titles (placeholder excluded) with word-set Jaccard >= 0.8.
WITH t AS (SELECT DISTINCT trim(regexp_replace(
    regexp_replace(
      translate(regexp_replace(title, '[\x{064B}-\x{0652}\x{0670}\x{0640}]', '', 'g'),
                'آأإٱىة٠١٢٣٤٥٦٧٨٩', 'اااايه0123456789'),
      '\pP', ' ', 'g'),
    '[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS norm_title FROM topic_corpus WHERE title IS NOT NULL),
w AS (SELECT norm_title, list_distinct(regexp_extract_all(norm_title, '[^\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words
      FROM t WHERE norm_title <> 'No title'),
s AS (SELECT * FROM w WHERE len(words) > 0),
p AS (SELECT a.norm_title AS title_a, b.norm_title AS title_b,
             len(list_intersect(a.words, b.words)) AS inter,
             len(list_distinct(list_concat(a.words, b.words))) AS uni
      FROM s a JOIN s b ON a.norm_title < b.norm_title)
SELECT title_a, title_b, inter / uni::DOUBLE AS jaccard FROM p WHERE 5 * inter >= 4 * uni
