SELECT * FROM news_docs QUALIFY row_number() OVER (PARTITION BY url ORDER BY file_id DESC) = 1
