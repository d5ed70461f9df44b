SELECT strftime(creation_date, '%Y-%m') AS year_month, count(*) AS n_questions,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
FROM questions GROUP BY ALL
