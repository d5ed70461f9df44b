WITH months AS (
  SELECT workshop_id,
         unnest(generate_series(date_trunc('month', min(day)), (SELECT max(day) FROM moves), INTERVAL 1 MONTH)) AS month
  FROM moves GROUP BY workshop_id
), stocks AS (
  SELECT w.workshop_id, month, part_id, sum(quantity) AS stock, max(day) < month - INTERVAL 11 MONTH AS idle
  FROM months w JOIN moves m ON m.workshop_id = w.workshop_id AND day <= last_day(month)
  GROUP BY w.workshop_id, month, part_id
), components AS (
  SELECT month, part_id,
         coalesce(last(unit_cost ORDER BY moved_at, move_id) FILTER (unit_cost IS NOT NULL), 0) AS cost,
         last(abc_class ORDER BY moved_at, move_id) FILTER (abc_class IS NOT NULL) = 'A' AS critical
  FROM (SELECT DISTINCT month FROM months) JOIN moves ON day <= last_day(month) GROUP BY ALL
)
SELECT workshop_id, strftime(month, '%Y-%m') AS year_month, sum(stock * cost)::DECIMAL(28, 2) AS stock_value,
       if(stock_value > 0, 100 * sum(if(critical, stock * cost, 0)) / stock_value, NULL)::DOUBLE AS pct_critical,
       if(stock_value > 0, 100 * sum(if(idle, stock * cost, 0)) / stock_value, NULL)::DOUBLE AS pct_idle,
       count(*) FILTER (critical AND stock <= 0) AS n_critical_empty
FROM stocks JOIN components USING (month, part_id) GROUP BY workshop_id, month
