SELECT coalesce(prec, 0) > 20 AS heavy_rain, count(*) AS n_posts, count(DISTINCT obs_date) AS n_days
FROM qa_posts JOIN weather_days ON obs_date = creation_date::DATE AND station = '9001' GROUP BY ALL
