SELECT weather, count(*) AS n_questions, count(answered) AS n_answered,
       avg(epoch_us(answered) - epoch_us(creation_date)) / 3.6e9 AS mean_response_hours
FROM questions JOIN working_days ON obs_date = creation_date::DATE
LEFT JOIN (SELECT parent_id AS id, min(creation_date) AS answered FROM answers WHERE score >= 0 GROUP BY 1) USING (id)
WHERE score >= 0 GROUP BY ALL
