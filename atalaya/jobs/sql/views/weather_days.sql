SELECT * FROM weather_records
QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY record_id DESC) = 1
