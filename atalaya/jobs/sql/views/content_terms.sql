SELECT file_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
FROM (SELECT file_id, unnest(regexp_extract_all(lower(content), '[\pL\p{Nd}_]{2,}')) AS term FROM articles)
WHERE term NOT IN string_split('de la el en y a los las del que un una por con para se', ' ')
GROUP BY file_id, term
QUALIFY df >= 2
