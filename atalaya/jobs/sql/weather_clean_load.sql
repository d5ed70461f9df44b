SELECT record_id, station, obs_date, altitud, tmed, prec, tmin, tmax, dir, velmedia, racha, sol, presmax, presmin,
       hrmedia, hrmax, hrmin, horatmin, horatmax, horaracha, horapresmax, horapresmin, horahrmax, horahrmin
FROM weather_records
