-- Seconds from a request's arrival to its first answer, per kind; quantiles are occurring latencies.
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
),
a AS (SELECT request_seq, min(answered_at) AS answered_at FROM lookup_answer_log GROUP BY 1),
q AS (SELECT request_seq, min(received_at) AS received_at FROM lookup_requests GROUP BY 1),
w AS (SELECT kind, (epoch_us(answered_at) - epoch_us(received_at)) / 1e6 AS seconds
      FROM k JOIN q USING (request_seq) LEFT JOIN a USING (request_seq))
SELECT kind, count(*) AS n_requests, count(*) - count(seconds) AS n_unanswered, avg(seconds) AS mean_seconds,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds,
       quantile_disc(seconds, 0.99) AS p99_seconds, max(seconds) AS max_seconds
FROM w GROUP BY kind
