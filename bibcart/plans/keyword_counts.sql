-- Occurrences of each title word outside the lower-cased stop-word list.
SELECT word, count(*) AS n
FROM (SELECT unnest(list_filter(string_split(lower(translate(title, '/:.?,', ' ')), ' '), lambda w: w <> '' AND w <> '-')) AS word FROM publications WHERE title IS NOT NULL)
WHERE word NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)
GROUP BY word
