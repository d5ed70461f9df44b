SELECT channel_id, channel_name, topic,
       regexp_extract_all(coalesce(array_to_string([v.description FOR v IN videos], ' '), ''), '[^ \t\n\r\f]+') AS words
FROM video_channels
