WITH pairs AS (
  SELECT a.feature AS column_a, b.feature AS column_b, regr_count(a.level, b.level) AS n_rows,
         nullif(corr(a.level, b.level), 'NaN') AS correlation
  FROM health_values a JOIN health_values b ON a.respondent_id = b.respondent_id AND a.feature <> b.feature
  GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY column_a ORDER BY abs(correlation) DESC NULLS LAST, column_b))::INT AS place
FROM pairs
