-- Top 50 words of "title topic" over all rows; ties by word.
WITH w AS (
  SELECT unnest(regexp_extract_all(coalesce(title, '') || ' ' || topic,
         '[^\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM topic_corpus
), c AS (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word)
SELECT word, n, rank::INTEGER AS rank FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c) WHERE rank <= 50
