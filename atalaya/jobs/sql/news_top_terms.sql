SELECT term, sum(tf)::BIGINT AS n_occurrences, count(*) AS n_articles,
       (row_number() OVER (ORDER BY sum(tf) DESC, term))::INT AS place
FROM content_terms GROUP BY term QUALIFY place <= 100
