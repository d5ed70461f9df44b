WITH asked AS (
  SELECT line_id, try_cast(f[1] AS BIGINT) AS question_id, try_cast(f[16] AS BIGINT) AS user_id
  FROM typed_dump_records
  WHERE prefix = 'P|' AND len(f) = 22 AND is_int[18] AND try_cast(f[18] AS INT) = 1
    AND is_long[1] AND f[1] <> '' AND is_long[16]
), authors AS (
  SELECT try_cast(f[1] AS BIGINT) AS user_id, arg_max('(' || f[9] || ',' || f[5] || ')', line_id) AS author_text
  FROM typed_dump_records WHERE prefix = 'U|' AND len(f) = 12 AND is_long[1] GROUP BY ALL
)
SELECT line_id, question_id, user_id, author_text FROM asked JOIN authors USING (user_id)
