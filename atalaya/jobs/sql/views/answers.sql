SELECT * FROM qa_posts WHERE post_type_id = 2
