SELECT feature AS column_name, count(level) AS n_values, count(*) - count(level) AS n_nulls,
       count(DISTINCT level) AS n_distinct, avg(level) AS mean_value, stddev_samp(level) AS sd_value,
       min(level)::DOUBLE AS min_value, quantile_cont(level, 0.25) AS q25, quantile_cont(level, 0.5) AS q50,
       quantile_cont(level, 0.75) AS q75, max(level)::DOUBLE AS max_value
FROM health_values GROUP BY feature
