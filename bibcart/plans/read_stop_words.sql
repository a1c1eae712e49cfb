-- Distinct lower-cased stop words, not trimmed.
SELECT DISTINCT lower(word) AS word FROM stop_words WHERE word IS NOT NULL
