WITH phrase AS (
  SELECT a.file_id FROM postings a JOIN postings b USING (file_id, field)
  WHERE field = 'content' AND a.term = 'banc' AND b.term = 'ulmed'
    AND list_has_any([p + 1 FOR p IN a.positions], b.positions)
), optional AS (
  SELECT file_id, count(*)::INT AS n_optional
  FROM postings WHERE field = 'title' AND term IN ('zorvi', 'quelmar') GROUP BY ALL
)
SELECT file_id, url, pub_date, title, n_optional, row_number() OVER (ORDER BY pub_date DESC, file_id) AS place
FROM articles JOIN optional USING (file_id)
WHERE file_id IN (SELECT file_id FROM postings WHERE field = 'content' AND term = 'banc')
  AND file_id NOT IN (SELECT file_id FROM phrase)
