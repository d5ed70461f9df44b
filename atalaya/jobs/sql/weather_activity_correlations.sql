WITH figures AS (
  SELECT creation_date::DATE AS obs_date, unnest(['n_questions', 'n_answers', 'mean_answer_score']) AS activity,
         unnest([count(*) FILTER (post_type_id = 1), count(*) FILTER (post_type_id = 2),
                 avg(score) FILTER (post_type_id = 2)]) AS figure
  FROM qa_posts GROUP BY obs_date
), readings AS (
  SELECT obs_date, unnest(['tmed', 'prec', 'sol', 'velmedia', 'hrmedia']) AS measure,
         unnest([tmed, prec, sol, velmedia, hrmedia]) AS reading
  FROM weather_days WHERE station = '9001'
)
SELECT measure, activity, count(*) AS n_days, nullif(corr(figure, reading), 'NaN') AS correlation
FROM figures JOIN readings USING (obs_date) WHERE figure + reading IS NOT NULL GROUP BY ALL
