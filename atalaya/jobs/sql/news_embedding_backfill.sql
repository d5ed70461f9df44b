WITH hashed AS (
  SELECT *, [('0x' || md5(lower(token))[:2])::INT % 32 FOR token IN regexp_extract_all(content, '[\pL\p{Nd}]+')] AS slots
  FROM articles
), counted AS (
  SELECT *, [len([slot FOR slot IN slots IF slot = i])::DOUBLE FOR i IN range(32)] AS counts FROM hashed
)
SELECT file_id, url, title,
       [n / greatest(sqrt(list_dot_product(counts, counts)), 1) FOR n IN counts] AS content_embedding
FROM counted
