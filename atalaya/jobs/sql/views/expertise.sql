WITH studied AS (
  SELECT unnest(['python', 'java', 'javascript', 'c#', 'php']) AS tag
), partners AS (
  SELECT user_id, count(*) AS n_partners FROM links GROUP BY ALL
), discussions AS (
  SELECT owner_user_id AS user_id,
         round(avg(coalesce(comment_count, 0))) + round(avg(coalesce(answer_count, 0))) AS discussion
  FROM tagged_questions JOIN studied USING (tag) GROUP BY ALL
), parts AS (
  SELECT user_id, tag, coalesce(n_total, 0) AS activity, coalesce(total_score + n_accepted, 0) AS approval,
         coalesce(n_partners, 0) AS n_partners, coalesce(discussion, 0)::BIGINT AS discussion
  FROM (SELECT id AS user_id, unnest((SELECT list(tag) FROM studied)) AS tag FROM graph_users)
  LEFT JOIN participation USING (user_id, tag) LEFT JOIN partners USING (user_id) LEFT JOIN discussions USING (user_id)
)
SELECT *, (3 * activity + 4 * approval + 2 * n_partners + discussion) / 10 AS expertise FROM parts
