WITH daily AS (
  FROM vehicle_register QUALIFY row_number() OVER (PARTITION BY vehicle_id, valid_from ORDER BY entry_id DESC) = 1
), starts AS (
  FROM daily
  QUALIFY (depot, in_fleet, capacity)
    IS DISTINCT FROM lag((depot, in_fleet, capacity)) OVER (PARTITION BY vehicle_id ORDER BY valid_from)
)
SELECT vehicle_id, (row_number() OVER life)::INT AS version_no, depot, in_fleet, capacity, valid_from,
       lead(valid_from) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW life AS (PARTITION BY vehicle_id ORDER BY valid_from)
