SELECT *, epoch_us(first_answer_at) // 1000 - epoch_us(asked_at) // 1000 AS first_answer_ms,
       epoch_us(accepted_answer_at) // 1000 - epoch_us(asked_at) // 1000 AS accepted_answer_ms
FROM (
  SELECT q.id AS question_id, q.creation_date AS asked_at, min(a.creation_date) AS first_answer_at,
         min(a.creation_date) FILTER (a.id = q.accepted_answer_id) AS accepted_answer_at
  FROM questions q LEFT JOIN answers a ON a.parent_id = q.id
  GROUP BY ALL
)
