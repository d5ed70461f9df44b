SELECT record_id, indicativo AS station, try_cast(fecha AS DATE) AS obs_date,
       try_cast(replace(regexp_extract(
         COLUMNS('^(altitud|tmed|prec|tmin|tmax|dir|velmedia|racha|sol|presmax|presmin|hrmedia|hrmax|hrmin)$'),
         '^\s*([+-]?\d+([.,]\d+)?)\s*$', 1), ',', '.') AS DOUBLE),
       try_strptime(fecha || ' ' || regexp_extract(COLUMNS('^hora'), '^\s*(([01]?\d|2[0-3])(:[0-5]?\d)?)\s*$', 1),
                    ['%Y-%m-%d %H:%M', '%Y-%m-%d %H'])
FROM weather_raw
WHERE strftime(try_cast(fecha AS DATE), '%Y-%m-%d') = fecha
