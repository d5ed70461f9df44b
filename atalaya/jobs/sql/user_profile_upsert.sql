WITH updates AS (
  SELECT try_cast(f[1] AS BIGINT) AS user_id, nullif(f[5], '') AS display_name, try_cast(f[9] AS INT) AS reputation,
         nullif(f[8], '') AS location, try_cast(f[4] AS TIMESTAMPTZ) AS creation_date
  FROM typed_dump_records
  WHERE prefix = 'U|' AND len(f) = 12 AND '' NOT IN (f[1], f[4]) AND is_long[1] AND is_long[3]
    AND list_bool_and(list_select(is_int, [6, 9, 10, 11])) AND is_time[4] AND is_time[7]
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1
)
SELECT *, if(user_id IN (SELECT id FROM graph_users), 'updated', 'inserted') AS origin FROM updates
UNION ALL
SELECT id, display_name, reputation, location, creation_date, if(creation_date IS NULL, 'stub', 'snapshot')
FROM graph_users LEFT JOIN qa_users USING (id)
WHERE id NOT IN (SELECT user_id FROM updates)
