SELECT (floor(tmed / 5) * 5)::INT AS band_min, (floor(tmed / 5) * 5 + 5)::INT AS band_max,
       count(*) AS n_answers, avg(score) AS mean_score
FROM answers JOIN weather_days ON obs_date = creation_date::DATE AND station = '9001'
WHERE tmed IS NOT NULL GROUP BY ALL
