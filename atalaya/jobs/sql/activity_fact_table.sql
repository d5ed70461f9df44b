SELECT post_type_id AS event_type, id AS source_id, creation_date, id AS post_id, parent_id, accepted_answer_id,
       owner_user_id AS user_id, NULL::BIGINT AS comment_id, NULL::BIGINT AS vote_id
FROM qa_posts WHERE post_type_id IN (1, 2)
UNION ALL SELECT 3, id, creation_date, post_id, NULL, NULL, user_id, id, NULL FROM qa_comments
UNION ALL SELECT 4, id, creation_date, post_id, NULL, NULL, user_id, NULL, id FROM qa_votes
UNION ALL SELECT 5, id, creation_date, NULL, NULL, NULL, id, NULL, NULL FROM qa_users
