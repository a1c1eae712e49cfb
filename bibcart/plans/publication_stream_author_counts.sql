-- Authorships and latest mdate per author name.
SELECT name AS author, count(*) AS n_papers, max(mdate) AS last_mdate
FROM (SELECT mdate, trim(unnest(author), chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name FROM publications)
WHERE name IS NOT NULL AND name <> ''
GROUP BY name
