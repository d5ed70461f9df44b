SELECT user_id, tag, count(*) FILTER (asked) AS n_asked, count(*) FILTER (NOT asked) AS n_answered,
       count(*) AS n_total, coalesce(sum(score), 0)::BIGINT AS total_score, count(*) FILTER (accepted) AS n_accepted
FROM (
  SELECT owner_user_id AS user_id, tag, true AS asked, score, false AS accepted FROM tagged_questions
  UNION ALL
  SELECT a.owner_user_id, tag, false, a.score, a.id = q.accepted_answer_id
  FROM answers a JOIN tagged_questions q ON a.parent_id = q.id
)
WHERE user_id IS NOT NULL
GROUP BY ALL
