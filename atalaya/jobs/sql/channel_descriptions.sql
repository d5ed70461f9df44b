SELECT channel_id, channel_name, topic, coalesce(array_to_string(words, ' '), '') AS channel_text, len(words) AS n_words
FROM channel_words
