SELECT u.id AS user_id, count(p.id) AS n_posts, count(p.id) FILTER (post_type_id = 2) AS n_answers
FROM qa_users u LEFT JOIN qa_posts p ON p.owner_user_id = u.id AND p.post_type_id IN (1, 2)
GROUP BY ALL
