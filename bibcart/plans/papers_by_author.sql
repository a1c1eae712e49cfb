-- Rows of the most prolific author name (case-insensitive substring of an entry), with their total;
-- one row with total 0 when nothing matches.
WITH counts AS (
  SELECT name, count(*) AS n FROM (SELECT trim(unnest(author), chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name FROM publications)
  WHERE name IS NOT NULL AND name <> '' GROUP BY name
),
q AS (SELECT lower(trim(name, chr(32)||chr(9))) AS nm FROM counts ORDER BY n DESC, name LIMIT 1),
m AS (
  SELECT p.pub_id, p.title, p.year FROM publications p, q
  WHERE coalesce(list_bool_or(list_transform(p.author, lambda a: coalesce(contains(lower(a), q.nm), false))), false)
)
SELECT pub_id, title, year, (SELECT count(*) FROM m) AS n_papers FROM m
UNION ALL
SELECT NULL, NULL, NULL, 0 WHERE (SELECT count(*) FROM m) = 0
