-- The 100 most frequent title words of the database venues since 2000, stop words removed.
WITH words AS (
  SELECT unnest(list_filter(string_split(lower(translate(title, '/:.?,', ' ')), ' '), lambda w: w <> '' AND w <> '-')) AS word FROM publications
  WHERE title IS NOT NULL AND year >= 2000 AND url IS NOT NULL
    AND (contains(url, 'db/journals/pvldb') OR contains(url, 'db/conf/sigmod') OR contains(url, 'db/conf/icde'))
), counts AS (
  SELECT word, count(*) AS n FROM words
  WHERE word NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL) GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 100
