WITH RECURSIVE starts(window_start, last) AS (
  SELECT min(creation_date)::DATE, max(creation_date)::DATE FROM qa_posts HAVING count(*) > 0
  UNION ALL
  SELECT (window_start + INTERVAL 6 MONTH)::DATE, last FROM starts WHERE window_start + INTERVAL 6 MONTH <= last
), windows AS (
  SELECT unnest((SELECT list(DISTINCT indicativo) FROM weather_raw)) AS station, window_start,
         least(last, (window_start + INTERVAL 6 MONTH)::DATE - 1) AS window_end
  FROM starts
)
SELECT w.*, count(obs_date) AS n_days_loaded, count(obs_date) = 0 AS is_pending
FROM windows w LEFT JOIN weather_days d ON d.station = w.station AND obs_date BETWEEN window_start AND window_end
GROUP BY ALL
