SELECT u.id AS user_id, u.creation_date AS signed_up_at, min(q.creation_date) AS first_question_at,
       epoch_us(min(q.creation_date)) // 1000 - epoch_us(u.creation_date) // 1000 AS wait_ms
FROM qa_users u JOIN questions q ON q.owner_user_id = u.id
GROUP BY u.id, u.creation_date
