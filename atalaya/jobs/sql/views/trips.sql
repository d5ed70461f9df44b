SELECT *, planned_departure::DATE AS service_date, hour(planned_departure)::INT AS slot,
       if(isodow(planned_departure) <= 5, 'working', 'non_working') AS day_type,
       if(operated, (epoch_us(actual_departure) - epoch_us(planned_departure)) / 6e7, NULL) AS departure_delay_min,
       if(operated, (epoch_us(actual_arrival) - epoch_us(planned_arrival)) / 6e7, NULL) AS arrival_delay_min,
       if(operated AND capacity > 0, 100 * max_passengers::BIGINT / capacity, NULL) AS occupancy_pct,
       if(operated AND max_passengers > 0,
          100 * (max_passengers::BIGINT - min_passengers) / max_passengers, NULL) AS variability_pct
FROM bus_trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY report_id DESC) = 1
