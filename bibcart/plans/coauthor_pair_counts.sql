-- Rows shared by every pair of distinct trimmed names (author_a < author_b).
WITH r AS (SELECT row_number() OVER () AS rid, list_sort(list_distinct(list_filter(list_transform(author, lambda a: trim(a, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11))), lambda a: a IS NOT NULL AND a <> ''))) AS names FROM publications),
e AS (SELECT rid, unnest(names) AS name FROM r)
SELECT a.name AS author_a, b.name AS author_b, count(*) AS n_papers
FROM e a JOIN e b ON a.rid = b.rid AND a.name < b.name
GROUP BY 1, 2
