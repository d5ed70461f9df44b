SELECT channel_id, topic, video_no, video.*
FROM (SELECT *, unnest(videos) AS video, generate_subscripts(videos, 1)::INT AS video_no FROM video_channels)
WHERE video IS NOT NULL
