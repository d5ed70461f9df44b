SELECT file_id, pub_date, title_embedding::DOUBLE[] AS vector
FROM articles
WHERE len(title_embedding) = 16 AND len([x FOR x IN title_embedding IF isfinite(x)]) = 16
  AND len([x FOR x IN title_embedding IF x <> 0]) > 0
