SELECT try_cast(f[17] AS BIGINT) AS question_id, count(*) AS n_answers
FROM typed_dump_records
WHERE prefix = 'P|' AND len(f) = 22 AND is_int[18] AND try_cast(f[18] AS INT) = 2 AND is_long[17] AND f[17] <> ''
GROUP BY ALL
