SELECT q.id AS question_id, display_name AS user_name, owner_user_id, title AS question_title, tags AS question_tags
FROM questions q LEFT JOIN qa_users u ON u.id = owner_user_id
WHERE owner_user_id IS NOT NULL
