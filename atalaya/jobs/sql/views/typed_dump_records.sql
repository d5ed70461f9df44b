-- For every field, whether it is empty or fits each of the three types.
SELECT *,
       [x = '' OR (x SIMILAR TO '-?\d+' AND try_cast(x AS BIGINT) IS NOT NULL) FOR x IN f] AS is_long,
       [x = '' OR (x SIMILAR TO '-?\d+' AND try_cast(x AS INT) IS NOT NULL) FOR x IN f] AS is_int,
       [x = '' OR coalesce(strftime(try_cast(x AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g') = x, false) FOR x IN f] AS is_time
FROM dump_records
