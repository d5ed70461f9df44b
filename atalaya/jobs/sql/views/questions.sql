SELECT *, regexp_extract_all(tags, '<([^>]+)>', 1) AS names FROM qa_posts WHERE post_type_id = 1
