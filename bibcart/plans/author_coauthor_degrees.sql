-- Distinct co-authors and rows listing each name.
WITH r AS (SELECT row_number() OVER () AS rid, list_sort(list_distinct(list_filter(list_transform(author, lambda a: trim(a, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11))), lambda a: a IS NOT NULL AND a <> ''))) AS names FROM publications),
e AS (SELECT rid, unnest(names) AS name FROM r),
papers AS (SELECT name, count(*) AS n_papers FROM e GROUP BY name),
co AS (SELECT a.name, count(DISTINCT b.name) AS n_coauthors FROM e a JOIN e b ON a.rid = b.rid AND a.name <> b.name GROUP BY a.name)
SELECT p.name AS author, coalesce(c.n_coauthors, 0) AS n_coauthors, p.n_papers
FROM papers p LEFT JOIN co c ON p.name = c.name
