-- Rows of the three database venues (url substring) from 2000 on.
SELECT pub_id, author, title, year, url
FROM publications
WHERE year >= 2000 AND url IS NOT NULL
  AND (contains(url, 'db/journals/pvldb') OR contains(url, 'db/conf/sigmod') OR contains(url, 'db/conf/icde'))
