WITH used AS (
  FROM health_values SEMI JOIN complete_respondents USING (respondent_id) WHERE feature <> 'diabetes_binary'
), pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
         covar_samp(a.level, b.level) FILTER (a.label = 0) AS cov_negative,
         covar_samp(a.level, b.level) FILTER (a.label = 1) AS cov_positive
  FROM used a JOIN used b USING (respondent_id) GROUP BY ALL
)
SELECT *, sqrt(sum((cov_negative - cov_positive) ** 2) OVER ()) AS frobenius_distance FROM pairs
