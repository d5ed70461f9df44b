SELECT n_questions, count(*) AS n_users
FROM (SELECT count(*) AS n_questions FROM questions WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id)
WHERE n_questions <= 34 GROUP BY ALL
