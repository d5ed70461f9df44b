SELECT u.id AS user_id, ask_year, display_name AS user_name, count(*) AS n_questions,
       sum(n_answers)::BIGINT AS total_answers, coalesce(sum(n_comments), 0)::BIGINT AS total_comments,
       round(100 * sum(n_answers) / count(*)) / 100 AS mean_answers, max(n_answers) AS max_answers
FROM question_totals JOIN qa_users u ON u.id = owner_user_id
LEFT JOIN (SELECT post_id, count(*) AS n_comments FROM qa_comments GROUP BY ALL) ON post_id = question_id
GROUP BY ALL
