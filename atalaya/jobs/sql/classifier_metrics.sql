WITH scored AS (
  SELECT feature, label = 1 AS sick, level >= threshold AS flagged,
         rank() OVER (PARTITION BY feature ORDER BY level) + (count(*) OVER (PARTITION BY feature, level) - 1) / 2 AS mid
  FROM health_values JOIN (VALUES ('gen_hlth', 3), ('bmi', 30), ('age', 9)) t(feature, threshold) USING (feature)
  WHERE level IS NOT NULL AND label IN (0, 1)
), counts AS (
  SELECT feature AS score_name, count(*) FILTER (sick AND flagged) AS tp, count(*) FILTER (NOT sick AND flagged) AS fp,
         count(*) FILTER (sick AND NOT flagged) AS fn, count(*) FILTER (NOT sick AND NOT flagged) AS tn,
         sum(mid) FILTER (sick) AS rank_sum
  FROM scored GROUP BY ALL
)
SELECT * EXCLUDE (rank_sum), (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM counts
