WITH judged AS (
  SELECT day_type, slot, unnest(['unpunctual', 'severe', 'not_operated', 'saturated']) AS incident, line_id,
         unnest([abs(arrival_delay_min) > 5, arrival_delay_min > 15, NOT operated, occupancy_pct > 90]) AS happened
  FROM trips
), rates AS (
  SELECT * EXCLUDE (happened), count(*) AS n_trips, 100 * count(*) FILTER (happened) / count(*) AS pct_incident
  FROM judged WHERE happened IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY day_type, slot, incident ORDER BY pct_incident DESC, line_id))::INT AS place
FROM rates WHERE pct_incident > 0 QUALIFY place <= 5
