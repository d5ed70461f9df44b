SELECT *, (row_number() OVER (PARTITION BY question_id ORDER BY creation_date DESC))::INT AS place
FROM (
  SELECT parent_id AS question_id, creation_date, id AS answer_id, owner_user_id, score,
         count(*) OVER same_key - 1 AS n_replaced
  FROM answers WHERE parent_id IS NOT NULL
  WINDOW same_key AS (PARTITION BY parent_id, creation_date)
  QUALIFY id = max(id) OVER same_key
)
