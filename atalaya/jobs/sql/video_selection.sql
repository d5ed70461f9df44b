WITH parsed AS (
  SELECT *, if(comment_count SIMILAR TO '\d{1,18}', try_cast(comment_count AS BIGINT), 0) AS n_comments,
         regexp_extract(duration, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$', ['h', 'm', 's']) AS parts
  FROM channel_videos
)
SELECT channel_id, video_no, topic, video_id, title, n_comments,
       3600 * concat('0', parts.h)::BIGINT + 60 * concat('0', parts.m)::BIGINT + concat('0', parts.s)::BIGINT
         AS duration_seconds
FROM parsed WHERE n_comments > 20 AND duration_seconds >= 300 AND length(description) > 50
