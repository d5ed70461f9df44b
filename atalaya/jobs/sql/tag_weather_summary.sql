SELECT tag, weather, count(*) AS n_questions, avg(score) AS mean_score, count(*) / max(n_days) AS questions_per_day
FROM tagged_questions JOIN working_days ON obs_date = creation_date::DATE
JOIN (SELECT weather, count(*) AS n_days FROM working_days GROUP BY ALL) USING (weather)
WHERE score >= 0 GROUP BY ALL
