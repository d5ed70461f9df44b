SELECT tag, CASE WHEN avg(delta) > 0 THEN 'CRECIMIENTO' WHEN avg(delta) < 0 THEN 'DECLIVE' ELSE 'ESTABLE' END AS trend,
       avg(delta) AS mean_delta, printf('%.1f', round_even(avg(delta) * 10, 0) / 10) AS mean_text,
       count(*)::INT AS n_months
FROM (
  FROM tag_months WHERE delta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY tag ORDER BY year_month DESC) <= 6
)
GROUP BY tag
