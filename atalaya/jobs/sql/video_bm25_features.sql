WITH described AS (
  SELECT *, right(channel_id::TEXT, 1) IN ('0', '1', '2') AS is_test FROM channel_videos
), counts AS (
  SELECT channel_id, video_no, term, is_test, count(*) AS tf
  FROM (SELECT *, unnest(regexp_extract_all(lower(description), '[\pL\p{Nd}_]{2,}')) AS term FROM described)
  GROUP BY ALL
), known AS (
  SELECT *, sum(tf) OVER (PARTITION BY channel_id, video_no) AS len,
         (SELECT count(*) FROM described WHERE NOT is_test) AS n, (SELECT sum(tf) FROM counts WHERE NOT is_test) AS total
  FROM counts JOIN (SELECT term, count(*) AS df FROM counts WHERE NOT is_test GROUP BY ALL) USING (term)
), raw AS (
  SELECT *, (ln((1 + n) / (1 + df)) + 1) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / (total / n))) AS w FROM known
)
SELECT channel_id, video_no, term, is_test, w / sqrt(sum(w * w) OVER (PARTITION BY channel_id, video_no)) AS weight
FROM raw
