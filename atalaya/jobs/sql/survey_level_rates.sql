SELECT feature, level, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative, avg(label) AS positive_rate
FROM health_values WHERE label IN (0, 1) AND level IS NOT NULL AND feature <> 'diabetes_binary' GROUP BY ALL
