WITH starts AS (
  FROM trips WHERE driver_id IS NOT NULL
  WINDOW career AS (PARTITION BY driver_id ORDER BY planned_departure, trip_id)
  QUALIFY row_number() OVER career = 1 OR driver_depot IS DISTINCT FROM lag(driver_depot) OVER career
       OR driver_contract IS DISTINCT FROM lag(driver_contract) OVER career
)
SELECT driver_id, driver_depot, driver_contract, planned_departure AS current_since,
       count(*) OVER (PARTITION BY driver_id) AS n_versions
FROM starts QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY planned_departure DESC, trip_id DESC) = 1
