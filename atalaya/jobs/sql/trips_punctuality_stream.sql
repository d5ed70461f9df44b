SELECT line_id, service_date, count(*) AS n_trips, count(*) FILTER (operated) AS n_operated,
       count(arrival_delay_min) AS n_timed, count(*) FILTER (arrival_delay_min BETWEEN -5 AND 5) AS n_punctual,
       count(*) FILTER (arrival_delay_min > 15) AS n_severe, 100 * n_punctual / nullif(n_timed, 0) AS pct_punctual
FROM trips GROUP BY line_id, service_date
