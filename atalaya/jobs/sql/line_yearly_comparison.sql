WITH measures AS (
  SELECT line_id, year(service_date)::INT AS service_year,
         unnest(['arrival_delay', 'departure_delay', 'variability', 'saturated']) AS indicator,
         unnest([arrival_delay_min, departure_delay_min, variability_pct, 100 * (occupancy_pct > 90)::INT]) AS measure
  FROM trips
), years AS (
  SELECT line_id, service_year, indicator, avg(measure) AS figure FROM measures WHERE measure IS NOT NULL GROUP BY ALL
)
SELECT y.line_id, y.service_year, y.indicator, y.figure AS current_value, p.figure AS previous_value,
       y.figure - p.figure AS yearly_change
FROM years y
LEFT JOIN years p ON p.line_id = y.line_id AND p.indicator = y.indicator AND p.service_year = y.service_year - 1
