SELECT id, post_type_id, owner_user_id, parent_id, creation_date, score, tags, body FROM qa_posts
