SELECT question_id, coalesce(answer_count, 0)::BIGINT AS declared_count, n_answers AS actual_count,
       declared_count = actual_count AS is_consistent
FROM question_totals JOIN questions ON id = question_id WHERE n_answers > 0
