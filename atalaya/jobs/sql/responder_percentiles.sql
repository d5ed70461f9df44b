WITH first_answers AS (
  SELECT a.owner_user_id AS user_id, epoch_us(a.creation_date) - epoch_us(q.creation_date) AS micros
  FROM answers a JOIN questions q ON a.parent_id = q.id
  QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY a.creation_date, a.id) = 1
)
SELECT user_id, count(*) AS n_first_answers, avg(micros) / 1e6 AS mean_seconds, min(micros) / 1e6 AS min_seconds,
       percent_rank() OVER (ORDER BY avg(micros)) AS percentile_rank
FROM first_answers WHERE user_id IS NOT NULL GROUP BY user_id
