-- One row per trimmed, non-empty author entry with its 1-based list position.
SELECT pub_id, CAST(pos AS INTEGER) AS position, name AS author
FROM (
  SELECT pub_id, generate_subscripts(author, 1) AS pos, trim(unnest(author), chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) AS name
  FROM publications
)
WHERE name IS NOT NULL AND name <> ''
