WITH hits AS (
  SELECT (row_number() OVER (ORDER BY pub_date DESC, file_id))::INT AS place, file_id, url, title, pub_date,
         count(*) OVER () AS total_hits
  FROM articles
  WHERE pub_date BETWEEN '2025-12-15' AND '2026-01-02'
    AND file_id IN (SELECT file_id FROM postings WHERE term IN ('banc', 'finanz'))
)
SELECT ceil(place / 5)::INT AS page_no, *, ceil(total_hits / 5)::BIGINT AS total_pages FROM hits WHERE place <= 10
