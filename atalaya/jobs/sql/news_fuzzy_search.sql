WITH wanted(query_text, word, max_edits, n_terms) AS (
  VALUES ('finansas Quelmor', 'finans', 2, 2), ('finansas Quelmor', 'quelmor', 2, 2),
         ('vivenda', 'vivend', 2, 1), ('lus', 'lus', 1, 1)
), plain AS (
  -- DuckDB counts bytes, so each character beyond ASCII is replaced by a one-byte one.
  SELECT file_id, field, regexp_replace(term, '[^ -~]', '?', 'g') AS term FROM postings
), closest AS (
  SELECT query_text, file_id, field, word, n_terms, min(levenshtein(term, word)) AS edits
  FROM plain JOIN wanted ON levenshtein(term, word) <= max_edits GROUP BY ALL
)
SELECT query_text, file_id, min(cost)::INT AS n_edits
FROM (SELECT query_text, file_id, field, sum(edits) AS cost FROM closest GROUP BY ALL HAVING count(*) = max(n_terms))
GROUP BY ALL
