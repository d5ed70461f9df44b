WITH wanted(query_word, word) AS (
  VALUES ('banka', 'bank'), ('vivenda', 'vivend'), ('hipotecs', 'hipotecs'), ('Quelmor', 'quelmor')
), vocabulary AS (
  SELECT field, term, count(*) AS n_articles FROM postings GROUP BY ALL
), candidates AS (
  SELECT query_word, v.field, v.term AS suggestion,
         levenshtein(regexp_replace(v.term, '[^ -~]', '?', 'g'), word)::INT AS distance, v.n_articles
  FROM wanted JOIN vocabulary v ON v.term[1] = word[1]
  LEFT JOIN vocabulary own ON own.field = v.field AND own.term = word
  WHERE v.n_articles > coalesce(own.n_articles, 0)
)
SELECT *, (row_number() OVER (PARTITION BY query_word, field ORDER BY distance, n_articles DESC, suggestion))::INT place
FROM candidates WHERE distance IN (1, 2) QUALIFY place <= 5
