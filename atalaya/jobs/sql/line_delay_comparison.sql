SELECT line_id, count(*) AS n_trips, avg(departure_delay_min) AS mean_departure_delay,
       avg(arrival_delay_min) AS mean_arrival_delay,
       avg(arrival_delay_min - departure_delay_min) AS minutes_lost_en_route
FROM trips WHERE arrival_delay_min - departure_delay_min IS NOT NULL GROUP BY line_id
