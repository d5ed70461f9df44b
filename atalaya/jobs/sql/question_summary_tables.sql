SELECT * FROM question_totals
