WITH measured AS (
  SELECT *, epoch(ends_at) - epoch(starts_at) AS duty, paid_minutes - agreed_minutes AS beyond,
         if(driver_id IS NULL, NULL, epoch(starts_at) - epoch(max(ends_at) OVER earlier)) AS rest
  FROM (SELECT DISTINCT * FROM driver_shifts)
  WINDOW earlier AS (PARTITION BY driver_id ORDER BY starts_at, shift_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT depot, strftime(starts_at, '%Y-%m') AS year_month, count(*) AS n_shifts,
       count(*) FILTER (driver_id IS NULL) AS n_unassigned,
       100 * sum(if(beyond > 0, beyond, 0)) / nullif(sum(paid_minutes) FILTER (beyond IS NOT NULL), 0) AS pct_overtime,
       count(*) FILTER (duty > 12 * 3600) AS n_long_shifts,
       count(*) FILTER (duty > 6 * 3600 AND break_minutes < 30) AS n_missed_breaks,
       count(*) FILTER (rest >= 0 AND rest < 11 * 3600) AS n_short_rests, count(*) FILTER (rest < 0) AS n_overlaps,
       100 * count(*) FILTER (duty > 12 * 3600 OR duty > 6 * 3600 AND break_minutes < 30 OR rest < 11 * 3600) / count(*)
         AS pct_shifts_in_breach
FROM measured GROUP BY ALL
