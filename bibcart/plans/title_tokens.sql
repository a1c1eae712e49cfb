-- Title words: delete : . ? , then / to space, split on spaces, lower-case, drop empty and '-'.
SELECT pub_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS position, unnest(words) AS word
FROM (SELECT pub_id, list_filter(string_split(lower(translate(title, '/:.?,', ' ')), ' '), lambda w: w <> '' AND w <> '-') AS words FROM publications WHERE title IS NOT NULL)
