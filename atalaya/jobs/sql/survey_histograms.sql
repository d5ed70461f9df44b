WITH bins AS (
  SELECT feature, min(level)::BIGINT AS lo, max(level) AS hi, unnest(range(10))::INT AS bin_no
  FROM health_values WHERE feature IN ('bmi', 'ment_hlth', 'phys_hlth', 'age') AND level IS NOT NULL GROUP BY feature
)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_end,
       count(level) FILTER (bin_no = CASE WHEN hi = lo THEN 0 WHEN level = hi THEN 9
                                          ELSE 10 * (level - lo) // (hi - lo) END) AS n_rows
FROM bins JOIN health_values USING (feature) GROUP BY ALL
