SELECT obs_date, CASE WHEN sum(prec::DECIMAL(18, 6)) > 20 * count(*) THEN 'heavy_rain'
                      WHEN sum(prec::DECIMAL(18, 6)) > 0 THEN 'rain' ELSE 'dry' END AS weather
FROM weather_days
WHERE prec IS NOT NULL AND isodow(obs_date) <= 5
  AND strftime(obs_date, '%-d/%-m') NOT IN ('1/1', '6/1', '1/5', '15/8', '12/10', '1/11', '6/12', '8/12', '25/12')
GROUP BY obs_date
