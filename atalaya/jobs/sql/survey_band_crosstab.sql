SELECT format('({}, {}]', low, high) AS band, gen_hlth AS level, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY low) AS share_of_band
FROM health_survey JOIN (VALUES (0, 18), (18, 25), (25, 30), (30, 40), (40, 100)) bands(low, high)
  ON low < bmi AND bmi <= high
WHERE gen_hlth IS NOT NULL GROUP BY low, high, gen_hlth
