SELECT id AS question_id, owner_user_id, creation_date, title, score, year(creation_date)::INT AS ask_year,
       month(creation_date)::INT AS ask_month, strftime(creation_date, '%Y-%m') AS year_month,
       row_number() OVER (PARTITION BY owner_user_id ORDER BY creation_date, id) AS place,
       avg(score) OVER (PARTITION BY owner_user_id, creation_date) AS mean_score_at_time
FROM questions WHERE owner_user_id IS NOT NULL
