WITH weeks AS (
  SELECT line_id, date_trunc('week', service_date)::DATE AS week_start, count(*) AS n_timed,
         100 * count(*) FILTER (arrival_delay_min BETWEEN -5 AND 5) / count(*) AS pct_punctual
  FROM trips WHERE arrival_delay_min IS NOT NULL GROUP BY ALL
)
SELECT w.*, p.pct_punctual AS previous_pct, w.pct_punctual >= greatest(90, p.pct_punctual) AS goal_met
FROM weeks w LEFT JOIN weeks p ON p.line_id = w.line_id AND p.week_start = w.week_start - 7
