WITH observations AS (
  SELECT itinerary_id, planned_departure AS valid_from, stop_codes FROM trips WHERE len(stop_codes) > 0
  QUALIFY trip_id = max(trip_id) OVER (PARTITION BY itinerary_id, planned_departure)
), starts AS (
  FROM observations
  QUALIFY stop_codes IS DISTINCT FROM lag(stop_codes) OVER (PARTITION BY itinerary_id ORDER BY valid_from)
), versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY itinerary_id ORDER BY valid_from) AS valid_to FROM starts
)
SELECT itinerary_id, valid_from, generate_subscripts(stop_codes, 1)::INT AS stop_no, unnest(stop_codes) AS stop_code,
       valid_to,
       (SELECT count(*) FROM trips t
        WHERE t.itinerary_id = v.itinerary_id AND planned_departure >= valid_from
          AND planned_departure < coalesce(valid_to, 'infinity')) AS n_trips
FROM versions v
