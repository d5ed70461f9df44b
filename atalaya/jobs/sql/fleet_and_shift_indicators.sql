WITH days_off AS (
  SELECT DISTINCT vehicle_id,
         unnest(generate_series(opened::DATE, greatest(opened, coalesce(closed, last_issue))::DATE, INTERVAL 1 DAY)) AS day
  FROM repairs
), in_fleet AS (
  SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS month
  FROM (FROM days_off UNION SELECT vehicle_id, service_date FROM trips WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id
), fleet AS (
  SELECT strftime(month, '%Y-%m') AS year_month, count(*) AS vehicles, sum(day(last_day(month))) AS vehicle_days,
         (SELECT count(*) FROM days_off WHERE date_trunc('month', day) = month) AS lost_days
  FROM in_fleet GROUP BY month
), shifts AS (
  SELECT service_date, (epoch(max(greatest(planned_arrival, planned_departure))) - epoch(min(planned_departure))) AS duty,
         sum(greatest(epoch(planned_arrival) - epoch(planned_departure), 0)) AS driving,
         epoch(min(planned_departure)) - epoch(lag(max(greatest(planned_arrival, planned_departure)))
                                               OVER (PARTITION BY driver_id ORDER BY service_date)) AS rest
  FROM trips WHERE driver_id IS NOT NULL GROUP BY driver_id, service_date
)
SELECT year_month, coalesce(vehicles, 0) AS n_vehicles, coalesce(lost_days, 0) AS n_days_in_repair,
       100 - 100 * lost_days / vehicle_days AS pct_fleet_available, count(duty) AS n_shifts,
       100 * sum(greatest(duty - 8 * 3600, 0)) / nullif(sum(duty), 0) AS pct_overtime,
       count(*) FILTER (duty > 13 * 3600) AS n_long_duties, count(*) FILTER (driving > 9 * 3600) AS n_long_drives,
       count(*) FILTER (rest < 11 * 3600) AS n_short_rests,
       100 * count(*) FILTER (duty > 13 * 3600 OR driving > 9 * 3600 OR rest < 11 * 3600) / nullif(count(duty), 0)
         AS pct_shifts_in_breach
FROM fleet FULL JOIN (SELECT *, strftime(service_date, '%Y-%m') AS year_month FROM shifts) USING (year_month)
GROUP BY ALL
