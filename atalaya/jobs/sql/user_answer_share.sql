SELECT user_id, nullif(c.n_posts, 0) AS n_posts, nullif(c.n_answers, 0) AS n_answers,
       c.n_answers / greatest(c.n_posts, 1) AS answer_share
FROM user_post_counts c
