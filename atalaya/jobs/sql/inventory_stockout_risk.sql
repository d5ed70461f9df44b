WITH totals AS (
  SELECT part_id, workshop_id, sum(quantity)::BIGINT AS stock,
         sum(if(recent AND quantity > 0, quantity, 0))::BIGINT AS recent_in,
         -sum(if(recent AND quantity < 0, quantity, 0))::BIGINT AS recent_out
  FROM (SELECT *, day > max(day) OVER () - 30 AS recent FROM moves) GROUP BY ALL
)
SELECT *, if(recent_out > recent_in, 30 * greatest(stock, 0) / (recent_out - recent_in), NULL) AS days_of_cover,
       coalesce(days_of_cover < 30, false) AS at_risk
FROM totals
