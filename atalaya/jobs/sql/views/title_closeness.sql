WITH asked(query_text) AS (
  VALUES ('bonos verdes'), ('aumento vivienda'), ('Zorvia crédito banca'), ('precio vivenda')
), hashed AS (
  SELECT text, [('0x' || md5(lower(token))[:2])::INT % 32 FOR token IN regexp_extract_all(text, '[\pL\p{Nd}]+')] AS slots
  FROM (SELECT title AS text FROM articles UNION FROM asked)
), encoded AS (
  SELECT text, [len([slot FOR slot IN slots IF slot = i])::DOUBLE FOR i IN range(32)] AS counts
  FROM hashed WHERE len(slots) > 0
)
SELECT query_text, file_id, url, title, pub_date, 1 + list_cosine_similarity(a.counts, b.counts) AS score,
       (row_number() OVER (PARTITION BY query_text ORDER BY round(score, 9) DESC, file_id))::INT AS place
FROM articles JOIN encoded AS a ON a.text = title, asked JOIN encoded AS b ON b.text = query_text
