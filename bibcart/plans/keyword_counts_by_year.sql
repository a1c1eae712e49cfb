-- Occurrences of each title word per year, stop words removed.
SELECT year, word, count(*) AS n
FROM (SELECT year, unnest(list_filter(string_split(lower(translate(title, '/:.?,', ' ')), ' '), lambda w: w <> '' AND w <> '-')) AS word FROM publications WHERE title IS NOT NULL AND year IS NOT NULL)
WHERE word NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)
GROUP BY year, word
