WITH raw AS (
  SELECT file_id, term, tf * (ln((1 + (SELECT count(*) FROM articles)) / (1 + df)) + 1) AS weight FROM content_terms
), scaled AS (
  SELECT term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY file_id)) AS weight FROM raw
)
SELECT term, sum(weight) / (SELECT count(*) FROM articles) AS mean_tfidf,
       (row_number() OVER (ORDER BY sum(weight) DESC, term))::INT AS place
FROM scaled GROUP BY term QUALIFY place <= 10
