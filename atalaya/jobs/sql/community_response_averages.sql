SELECT *, mean_hours / 24 AS mean_days
FROM (
  SELECT 'first_question' AS measure, count(*) AS n_cases, avg(wait_ms) / 3.6e6 AS mean_hours FROM first_questions
  UNION ALL SELECT 'first_answer', count(first_answer_ms), avg(first_answer_ms) / 3.6e6 FROM response_times
  UNION ALL SELECT 'accepted_answer', count(accepted_answer_ms), avg(accepted_answer_ms) / 3.6e6 FROM response_times
)
