WITH remarks AS (
  FROM qa_comments WHERE user_id IN (SELECT id FROM graph_users) AND post_id IN (SELECT id FROM qa_posts)
)
SELECT 'WROTE' AS edge_type, owner_user_id::TEXT AS src, id::TEXT AS dst FROM qa_posts WHERE owner_user_id IS NOT NULL
UNION SELECT 'ANSWERS', a.id::TEXT, q.id::TEXT FROM answers a JOIN questions q ON a.parent_id = q.id
UNION SELECT 'TAGGED_WITH', id::TEXT, tag FROM tagged_questions
UNION SELECT 'TAGS', tag, id::TEXT FROM tagged_questions
UNION SELECT 'INTERESTED_IN', user_id::TEXT, tag FROM interests
UNION SELECT 'RECIPROCATE', user_id::TEXT, partner_id::TEXT FROM links
UNION SELECT 'COMMENTED', user_id::TEXT, id::TEXT FROM remarks
UNION SELECT 'ON', id::TEXT, post_id::TEXT FROM remarks
