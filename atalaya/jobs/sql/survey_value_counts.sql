SELECT feature, level, count(*) AS n_rows FROM health_values GROUP BY ALL
