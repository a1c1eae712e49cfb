-- One typed request per request_seq: author, coauthor, clique (names and [N]) or invalid.
WITH r AS (SELECT DISTINCT request_seq, line FROM lookup_requests),
t AS (SELECT request_seq, trim(line, chr(32)||chr(9)) AS s FROM r),
p AS (
  SELECT request_seq, s,
         trim(substr(s, 8), chr(32)||chr(9)) AS a_name,
         trim(substr(s, 10), chr(32)||chr(9)) AS c_name,
         regexp_matches(s, '^clique:(.*)\[([0-9]+)\]$') AS is_q,
         list_transform(string_split(regexp_extract(s, '^clique:(.*)\[([0-9]+)\]$', 1), ','), lambda x: trim(x, chr(32)||chr(9))) AS q_names,
         TRY_CAST(regexp_extract(s, '^clique:(.*)\[([0-9]+)\]$', 2) AS INTEGER) AS q_n
  FROM t
),
k AS (
  SELECT *, CASE
      WHEN starts_with(s, 'author:') AND a_name <> '' THEN 'author'
      WHEN starts_with(s, 'coauthor:') AND c_name <> '' THEN 'coauthor'
      WHEN is_q AND q_n IS NOT NULL AND NOT list_contains(q_names, '') THEN 'clique'
      ELSE 'invalid' END AS kind
  FROM p
)
SELECT request_seq, kind,
       CASE kind WHEN 'author' THEN [a_name] WHEN 'coauthor' THEN [c_name] WHEN 'clique' THEN q_names
            ELSE CAST([] AS VARCHAR[]) END AS names,
       CASE WHEN kind = 'clique' THEN q_n END AS min_papers
FROM k
