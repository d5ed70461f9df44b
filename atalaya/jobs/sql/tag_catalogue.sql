SELECT tag, count(*) AS n_questions FROM tagged_questions GROUP BY tag
