SELECT station, obs_date, record_id, tmed, prec, tmin, tmax FROM weather_days
