-- First and last year, distinct years and authorships per author name.
SELECT name AS author, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years, count(*) AS n_papers
FROM (SELECT year, trim(unnest(author), chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name FROM publications)
WHERE name IS NOT NULL AND name <> ''
GROUP BY name
