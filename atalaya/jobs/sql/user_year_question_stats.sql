SELECT display_name AS user_name, strftime(q.creation_date, '%Y') AS ask_year, count(*) AS n_questions,
       sum(answer_count)::BIGINT AS total_answers, sum(comment_count)::BIGINT AS total_comments,
       round(100 * sum(answer_count) / count(answer_count)) / 100 AS mean_answers, max(answer_count) AS max_answers
FROM questions q JOIN qa_users u ON u.id = owner_user_id GROUP BY ALL
