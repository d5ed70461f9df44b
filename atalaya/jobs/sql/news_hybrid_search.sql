WITH closest AS (
  SELECT file_id, (1 + list_cosine_similarity(vector, list_resize([4, 3, 2, 1], 16, 0)::DOUBLE[])) / 2 AS closeness
  FROM title_vectors WHERE pub_date BETWEEN '2025-12-15' AND '2026-01-02'
  ORDER BY closeness DESC, file_id LIMIT 50
), lexical AS (
  SELECT file_id, score AS bm25 FROM ranked_hits JOIN articles USING (file_id)
  WHERE query_text = 'banca finanzas' AND pub_date BETWEEN '2025-12-15' AND '2026-01-02'
)
SELECT file_id, coalesce(bm25, 0) AS lexical_score, coalesce(closeness, 0) AS vector_score,
       0.7 * lexical_score + 0.3 * vector_score AS score
FROM lexical FULL JOIN closest USING (file_id)
