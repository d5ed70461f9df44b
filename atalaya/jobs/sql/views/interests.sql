SELECT DISTINCT owner_user_id AS user_id, tag FROM tagged_questions WHERE owner_user_id IS NOT NULL
