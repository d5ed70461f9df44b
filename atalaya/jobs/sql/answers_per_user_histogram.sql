SELECT n_answers, count(*) AS n_users FROM user_post_counts WHERE n_answers <= 130 GROUP BY ALL
