WITH loaded AS (
  SELECT 'qa_posts' AS table_name, id, creation_date FROM qa_posts
  UNION ALL SELECT 'qa_users', id, creation_date FROM qa_users
  UNION ALL SELECT 'qa_comments', id, creation_date FROM qa_comments
  UNION ALL SELECT 'qa_votes', id, creation_date FROM qa_votes
  UNION ALL SELECT unnest(['qa_posts', 'qa_users', 'qa_comments', 'qa_votes']), NULL, NULL
)
SELECT table_name, count(id) AS n_rows, count(DISTINCT id) AS n_ids,
       min(creation_date) AS first_created, max(creation_date) AS last_created
FROM loaded GROUP BY ALL
