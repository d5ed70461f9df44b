WITH weighted AS (
  SELECT tag, creation_date, 1.0 AS weight FROM tagged_questions
  UNION ALL
  SELECT tag, a.creation_date, 0.5 FROM answers a JOIN tagged_questions q ON a.parent_id = q.id
), months AS (
  SELECT tag, strftime(creation_date, '%Y-%m') AS year_month, sum(weight)::DOUBLE AS activity
  FROM weighted GROUP BY ALL
)
SELECT *, activity - lag(activity) OVER (PARTITION BY tag ORDER BY year_month) AS delta FROM months
