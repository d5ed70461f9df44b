WITH listed AS (
  SELECT id AS question_id, unnest(list_intersect([lower(name) FOR name IN names], studied)) AS tag
  FROM (SELECT *, ['python', 'java', 'javascript', 'c#', 'php'] AS studied FROM questions)
  WHERE list_has_any(names, studied)
)
SELECT tag, ask_year, question_id, n_answers,
       (row_number() OVER (PARTITION BY tag, ask_year ORDER BY n_answers DESC, question_id))::INT AS place,
       (dense_rank() OVER (PARTITION BY tag, ask_year ORDER BY n_answers DESC))::INT AS dense_place
FROM listed JOIN question_totals USING (question_id)
