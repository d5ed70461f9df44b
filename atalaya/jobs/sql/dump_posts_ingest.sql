SELECT try_cast(f[1] AS BIGINT) AS id, line_id, try_cast(f[18] AS INT) AS post_type_id,
       try_cast(f[17] AS BIGINT) AS parent_id, try_cast(f[16] AS BIGINT) AS owner_user_id,
       try_cast(f[9] AS TIMESTAMP) AS creation_date, try_cast(f[19] AS INT) AS score,
       nullif(f[20], '') AS tags, nullif(f[21], '') AS title, nullif(f[4], '') AS body
FROM typed_dump_records
WHERE prefix = 'P|' AND len(f) = 22 AND '' NOT IN (f[1], f[9], f[18])
  AND list_bool_and(list_select(is_long, [1, 2, 14, 16, 17]) || list_select(is_int, [3, 6, 10, 18, 19, 22])
                    || list_select(is_time, [5, 7, 9, 11, 12]))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
