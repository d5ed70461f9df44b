SELECT * FROM first_questions
