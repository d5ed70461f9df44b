SELECT respondent_id, label, feature, level
FROM (SELECT *, diabetes_binary AS label FROM health_survey)
UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(* EXCLUDE (respondent_id, label))))
