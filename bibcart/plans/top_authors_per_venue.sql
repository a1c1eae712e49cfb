-- The ten most prolific authors of each venue folder since 2000.
WITH names AS (
  SELECT split_part(url, '/', 3) AS venue, trim(unnest(author), chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name
  FROM publications WHERE year >= 2000 AND starts_with(url, 'db/')
), counts AS (
  SELECT venue, name AS author, count(*) AS n_papers FROM names
  WHERE name IS NOT NULL AND name <> '' GROUP BY venue, name
), ranked AS (
  SELECT venue, CAST(row_number() OVER (PARTITION BY venue ORDER BY n_papers DESC, author) AS INTEGER) AS rank,
         author, n_papers FROM counts
)
SELECT venue, rank, author, n_papers FROM ranked WHERE rank <= 10
