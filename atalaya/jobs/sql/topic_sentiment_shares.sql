WITH balances AS (
  SELECT topic, list_sum([(lower(token) IN ('genial', 'gracias', 'excelente', 'encanta'))::INT
                          - (lower(token) IN ('malo', 'aburrido', 'horrible', 'mentira'))::INT
                          FOR token IN regexp_extract_all(c.comment_text, '[\pL\p{Nd}]+')]) AS balance
  FROM (SELECT channel_id, unnest(comments) AS c FROM channel_videos) JOIN video_channels USING (channel_id)
  WHERE c.comment_text NOT SIMILAR TO '[\s\pZ]*'
)
SELECT topic, CASE WHEN balance > 0 THEN 'POS' WHEN balance < 0 THEN 'NEG' ELSE 'NEU' END AS sentiment,
       count(*) AS n_comments, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share_of_topic
FROM balances GROUP BY topic, sentiment
