SELECT user_id, histogram(tag) AS tag_counts, list(DISTINCT tag ORDER BY tag) AS tag_list
FROM (SELECT owner_user_id AS user_id, unnest(names) AS tag FROM questions WHERE owner_user_id IS NOT NULL)
GROUP BY user_id
