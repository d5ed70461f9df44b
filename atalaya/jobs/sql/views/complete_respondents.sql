SELECT * FROM health_survey WHERE diabetes_binary IN (0, 1) AND COLUMNS(*) IS NOT NULL
