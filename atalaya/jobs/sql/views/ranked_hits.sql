WITH lengths AS (
  SELECT *, sum(tf) OVER (PARTITION BY file_id, field) AS len, count(*) OVER (PARTITION BY field, term) AS df,
         sum(tf) OVER (PARTITION BY field) AS total, (SELECT count(*) FROM articles) AS n
  FROM postings
), best AS (
  SELECT file_id, term, max(if(field = 'title', 2, 1) * ln(1 + (n - df + 0.5) / (df + 0.5))
                            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / (total / n)))) AS score
  FROM lengths GROUP BY ALL
), wanted(query_text, term, n_terms) AS (
  VALUES ('banca finanzas', 'banc', 2), ('banca finanzas', 'finanz', 2), ('hipotecas', 'hipotec', 1),
         ('precio de la vivienda', 'preci', 2), ('precio de la vivienda', 'viviend', 2)
)
SELECT query_text, file_id, sum(score) AS score
FROM best JOIN wanted USING (term) GROUP BY query_text, file_id HAVING count(*) = max(n_terms)
