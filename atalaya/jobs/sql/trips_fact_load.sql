SELECT trip_id, line_id, itinerary_id, vehicle_id, driver_id, operated, service_date, slot, day_type,
       departure_delay_min, arrival_delay_min, occupancy_pct, variability_pct
FROM trips
