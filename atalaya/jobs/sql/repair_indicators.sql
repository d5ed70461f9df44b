WITH flagged AS (
  SELECT *, EXISTS (FROM repairs o
                    WHERE o.vehicle_id = r.vehicle_id AND o.repair_id <> r.repair_id
                      AND o.closed BETWEEN r.opened - INTERVAL 720 HOUR AND r.opened) AS is_rework
  FROM repairs r
)
SELECT workshop_id, strftime(opened, '%Y-%m') AS year_month, count(*) AS n_repairs, count(closed) AS n_closed,
       count(*) FILTER (is_rework) AS n_rework, 100 * avg(is_rework::INT) AS pct_rework,
       avg(epoch_us(closed) - epoch_us(opened)) / 3.6e9 AS mean_repair_hours
FROM flagged GROUP BY ALL
