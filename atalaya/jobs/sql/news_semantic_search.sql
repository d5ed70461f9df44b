SELECT query_text, place, file_id, url, title, pub_date, score
FROM title_closeness WHERE query_text != 'precio vivenda' AND place <= 8
