WITH texts AS (
  SELECT file_id, 'title' AS field, title AS text FROM articles
  UNION ALL
  SELECT file_id, 'content', content FROM articles
), split AS (
  SELECT file_id, field,
         regexp_extract_all(regexp_replace(strip_accents(lower(text)), '\pM', '', 'g'), '[\pL\p{Nd}]+') AS words
  FROM texts
), numbered AS (
  SELECT file_id, field, unnest(words) AS word, generate_subscripts(words, 1)::INT AS position FROM split
)
SELECT file_id, field,
       CASE WHEN length(word) < 5 THEN word
            WHEN word LIKE '%eses' THEN word[:-3]
            WHEN word LIKE '%ces' THEN word[:-4] || 'z'
            ELSE regexp_replace(word, '[oae]s?$', '') END AS term,
       count(*)::INT AS tf, list(position ORDER BY position) AS positions
FROM numbered
WHERE word NOT IN string_split('de la el en y a los las del que un una por con para se', ' ')
GROUP BY ALL
