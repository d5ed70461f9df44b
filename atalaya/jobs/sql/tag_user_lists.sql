SELECT tag, count(*) AS n_questions, count(DISTINCT owner_user_id) AS n_users,
       list(DISTINCT owner_user_id ORDER BY owner_user_id) AS user_ids
FROM tagged_questions WHERE owner_user_id IS NOT NULL GROUP BY tag
