SELECT line_id, strftime(service_date, '%Y-%m') AS year_month, day_type, count(*) AS n_trips,
       100 * avg((arrival_delay_min BETWEEN -5 AND 5)::INT) AS pct_punctual,
       100 * avg((arrival_delay_min > 15)::INT) AS pct_severe, 100 * avg((occupancy_pct > 90)::INT) AS pct_saturated,
       100 * avg(operated::INT) AS pct_operated, 100 * count(driver_id) / count(*) AS pct_covered,
       avg(arrival_delay_min) AS mean_arrival_delay, avg(departure_delay_min) AS mean_departure_delay,
       avg(occupancy_pct) AS mean_occupancy, avg(variability_pct) AS mean_variability
FROM trips GROUP BY ALL
