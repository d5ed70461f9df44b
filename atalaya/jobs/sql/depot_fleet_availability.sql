WITH days_off AS (
  SELECT DISTINCT vehicle_id, true AS is_off,
         unnest(generate_series(opened::DATE, greatest(opened, coalesce(closed, last_issue))::DATE, INTERVAL 1 DAY)) AS day
  FROM repairs
), calendar AS (
  SELECT unnest(generate_series(date_trunc('month', min(day)), last_day(max(day)), INTERVAL 1 DAY)) AS day FROM days_off
), states AS (
  FROM calendar JOIN vehicle_register ON valid_from <= day
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, day ORDER BY valid_from DESC, entry_id DESC) = 1
)
SELECT depot, strftime(day, '%Y-%m') AS year_month, count(DISTINCT vehicle_id) AS n_vehicles, count(*) AS n_fleet_days,
       count(is_off) AS n_days_in_repair, 100 - 100 * count(is_off) / count(*) AS pct_available
FROM states LEFT JOIN days_off USING (vehicle_id, day) WHERE in_fleet GROUP BY ALL
