WITH newest AS (FROM title_vectors ORDER BY pub_date DESC, file_id DESC LIMIT 10)
SELECT q.file_id AS query_file_id, v.file_id, list_cosine_similarity(q.vector, v.vector) + 1 AS score,
       (row_number() OVER (PARTITION BY q.file_id ORDER BY score DESC, v.file_id))::INT AS place
FROM newest q JOIN title_vectors v ON true QUALIFY place <= 5
