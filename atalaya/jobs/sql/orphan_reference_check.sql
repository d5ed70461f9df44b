WITH to_users AS (
  SELECT 'qa_posts.owner_user_id' AS source_column, owner_user_id AS id FROM qa_posts
  UNION ALL SELECT 'qa_comments.user_id', user_id FROM qa_comments
  UNION ALL SELECT 'qa_votes.user_id', user_id FROM qa_votes
), to_posts AS (
  SELECT 'qa_posts.parent_id' AS source_column, parent_id AS id FROM qa_posts
  UNION ALL SELECT 'qa_posts.accepted_answer_id', accepted_answer_id FROM qa_posts
  UNION ALL SELECT 'qa_comments.post_id', post_id FROM qa_comments
  UNION ALL SELECT 'qa_votes.post_id', post_id FROM qa_votes
)
SELECT source_column, id AS missing_id, count(*) AS n_rows
FROM (FROM to_users ANTI JOIN qa_users USING (id) UNION ALL FROM to_posts ANTI JOIN qa_posts USING (id))
WHERE id IS NOT NULL
GROUP BY ALL
