-- Ten words a day whose share of the headlines rose most against the seven days before.
WITH d AS (
  SELECT topic AS source, "partition", "offset", timestamp AT TIME ZONE 'UTC' AS ts, value,
         try(decode(value)) AS s
  FROM (SELECT DISTINCT * FROM headline_messages)),
j AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(try_cast(s AS JSON)) = 'OBJECT' THEN try_cast(s AS JSON) END AS o,
         (value IS NOT NULL AND octet_length(value) > 0
          AND NOT coalesce(json_valid(s) AND json_type(try_cast(s AS JSON)) = 'OBJECT', false)) AS corrupt
  FROM d),
h AS (
  SELECT source, "partition", "offset", ts, value, corrupt,
         json_extract_string(o, '$.title') AS title, json_extract_string(o, '$.link') AS link
  FROM j),
t AS (
  SELECT DISTINCT ts::DATE AS day, trim(regexp_replace(
    regexp_replace(
      translate(regexp_replace(title, '[\x{064B}-\x{0652}\x{0670}\x{0640}]', '', 'g'),
                'آأإٱىة٠١٢٣٤٥٦٧٨٩', 'اااايه0123456789'),
      '\pP', ' ', 'g'),
    '[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS text FROM h WHERE title IS NOT NULL),
a AS (SELECT day, count(*) AS n FROM t WHERE text <> '' GROUP BY day),
w AS (
  SELECT day, word, count(*) AS titles
  FROM (SELECT day, unnest(list_distinct(string_split(text, ' '))) AS word FROM t WHERE text <> '')
  WHERE lower(word) NOT IN (SELECT lower(trim(regexp_replace(
    regexp_replace(
      translate(regexp_replace(word, '[\x{064B}-\x{0652}\x{0670}\x{0640}]', '', 'g'),
                'آأإٱىة٠١٢٣٤٥٦٧٨٩', 'اااايه0123456789'),
      '\pP', ' ', 'g'),
    '[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) FROM stop_words)
  GROUP BY day, word),
b AS (
  SELECT w.*, a.n, (SELECT sum(x.n) FROM a x WHERE x.day BETWEEN w.day - 7 AND w.day - 1) AS n_before,
         coalesce((SELECT sum(x.titles) FROM w x WHERE x.word = w.word AND x.day BETWEEN w.day - 7 AND w.day - 1), 0) AS titles_before
  FROM w JOIN a ON a.day = w.day),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY titles * n_before - titles_before * n DESC, word) AS rank
  FROM b WHERE titles * n_before - titles_before * n > 0)
SELECT day, rank::INT AS rank, word, titles, titles / n::DOUBLE AS share, titles_before::DOUBLE / n_before::DOUBLE AS before FROM r WHERE rank <= 10
