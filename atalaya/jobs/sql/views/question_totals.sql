SELECT q.id AS question_id, q.owner_user_id, strftime(q.creation_date, '%Y') AS ask_year,
       count(a.id) AS n_answers, coalesce(sum(a.score), 0)::BIGINT AS score_total
FROM questions q LEFT JOIN answers a ON a.parent_id = q.id
GROUP BY ALL
