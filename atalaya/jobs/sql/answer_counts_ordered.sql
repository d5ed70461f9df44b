SELECT parent_id AS question_id, count(*) AS n_answers, row_number() OVER (ORDER BY count(*) DESC, parent_id) AS place
FROM answers WHERE parent_id IS NOT NULL GROUP BY parent_id
