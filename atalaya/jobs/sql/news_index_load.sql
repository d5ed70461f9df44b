SELECT md5(url) AS doc_key, url, file_id, folder, pub_date, title, content, document_type, n_copies
FROM articles JOIN (SELECT url, count(*) AS n_copies FROM news_docs GROUP BY ALL) USING (url)
