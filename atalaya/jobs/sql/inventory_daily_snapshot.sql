WITH days AS (
  SELECT part_id, workshop_id,
         unnest(generate_series(min(day), (SELECT max(day) FROM moves), INTERVAL 1 DAY))::DATE AS day
  FROM moves GROUP BY part_id, workshop_id
), flows AS (
  SELECT part_id, workshop_id, day, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_in,
         coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_out
  FROM days LEFT JOIN moves USING (part_id, workshop_id, day) GROUP BY ALL
), costs AS (
  SELECT part_id, day, last(unit_cost ORDER BY moved_at, move_id) AS unit_cost
  FROM moves WHERE unit_cost IS NOT NULL GROUP BY ALL
)
SELECT part_id, workshop_id, f.day AS snapshot_date, units_in, units_out,
       (sum(units_in - units_out) OVER (PARTITION BY part_id, workshop_id ORDER BY f.day))::BIGINT AS stock,
       unit_cost, (stock * unit_cost)::DECIMAL(28, 2) AS stock_value
FROM flows f ASOF LEFT JOIN costs USING (part_id, day)
