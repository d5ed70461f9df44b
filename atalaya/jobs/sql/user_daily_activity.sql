SELECT owner_user_id AS user_id, creation_date::DATE AS activity_date,
       count(*) FILTER (post_type_id = 1) AS questions_asked, count(*) FILTER (post_type_id = 2) AS answers_given
FROM qa_posts WHERE post_type_id IN (1, 2) AND owner_user_id IS NOT NULL
GROUP BY ALL
