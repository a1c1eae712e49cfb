-- The 100 most prolific authors of the database venues since 2000.
WITH names AS (
  SELECT trim(unnest(author), chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name
  FROM publications
  WHERE year >= 2000 AND url IS NOT NULL
    AND (contains(url, 'db/journals/pvldb') OR contains(url, 'db/conf/sigmod') OR contains(url, 'db/conf/icde'))
), counts AS (
  SELECT name AS author, count(*) AS n_papers FROM names WHERE name IS NOT NULL AND name <> '' GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY n_papers DESC, author) AS INTEGER) AS rank, author, n_papers
FROM counts ORDER BY n_papers DESC, author LIMIT 100
