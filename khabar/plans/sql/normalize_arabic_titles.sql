-- Arabic normalization: diacritics and tatweel out, letter variants and digits unified,
-- punctuation to spaces, white space collapsed and trimmed.
SELECT row_id,
  trim(regexp_replace(
    regexp_replace(
      translate(regexp_replace(title, '[\x{064B}-\x{0652}\x{0670}\x{0640}]', '', 'g'),
                'آأإٱىة٠١٢٣٤٥٦٧٨٩', 'اااايه0123456789'),
      '\pP', ' ', 'g'),
    '[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS norm_title
FROM topic_corpus WHERE title IS NOT NULL
