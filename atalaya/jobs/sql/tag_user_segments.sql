SELECT tag, owner_user_id // 65536 AS segment, count(*) AS n_questions,
       list(DISTINCT owner_user_id ORDER BY owner_user_id) AS user_ids
FROM tagged_questions WHERE owner_user_id IS NOT NULL GROUP BY ALL
