WITH listed AS (
  SELECT channel_id, video_no, generate_subscripts(comments, 1)::INT AS comment_no, unnest(comments) AS c
  FROM channel_videos
), balances AS (
  SELECT *, list_sum([(lower(token) IN ('genial', 'gracias', 'excelente', 'encanta'))::INT
                      - (lower(token) IN ('malo', 'aburrido', 'horrible', 'mentira'))::INT
                      FOR token IN regexp_extract_all(c.comment_text, '[\pL\p{Nd}]+')[:512]]) AS balance
  FROM listed WHERE c IS NOT NULL
)
SELECT channel_id, video_no, comment_no, c.author,
       CASE WHEN coalesce(c.comment_text, '') SIMILAR TO '[\s\pZ]*' THEN NULL
            WHEN balance > 0 THEN 'POS' WHEN balance < 0 THEN 'NEG' ELSE 'NEU' END AS sentiment
FROM balances
