WITH hashed AS (
  SELECT *, [('0x' || md5(word)[:2])::INT % 64 FOR word IN words] AS slots FROM channel_words WHERE len(words) > 0
), vectors AS MATERIALIZED (
  SELECT channel_id, topic, [len([slot FOR slot IN slots IF slot = i])::DOUBLE FOR i IN range(64)] AS vector FROM hashed
)
SELECT a.channel_id, b.channel_id AS other_channel_id, list_cosine_similarity(a.vector, b.vector) AS cosine,
       a.topic = b.topic AS same_topic,
       (row_number() OVER (PARTITION BY a.channel_id ORDER BY round(cosine, 12) DESC, b.channel_id))::INT AS place
FROM vectors a JOIN vectors b ON a.channel_id <> b.channel_id QUALIFY place <= 5
