SELECT id FROM qa_users UNION SELECT owner_user_id FROM qa_posts WHERE owner_user_id IS NOT NULL
