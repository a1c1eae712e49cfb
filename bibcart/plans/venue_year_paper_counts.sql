-- Rows and distinct keys per venue folder and year (null year is its own group).
SELECT split_part(url, '/', 3) AS venue, year, count(*) AS n_rows, count(DISTINCT pub_id) AS n_keys
FROM publications WHERE starts_with(url, 'db/')
GROUP BY 1, 2
