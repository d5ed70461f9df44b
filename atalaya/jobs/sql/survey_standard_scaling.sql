WITH used AS (
  SELECT *, respondent_id % 5 = 0 AS is_test FROM health_values SEMI JOIN complete_respondents USING (respondent_id)
), fitted AS (
  SELECT feature, avg(level) AS mean, coalesce(nullif(stddev_pop(level), 0), 1) AS sd FROM used WHERE NOT is_test GROUP BY 1
), scaled AS (
  SELECT respondent_id, is_test, map(list(feature), list((level - mean) / sd)) AS z
  FROM used JOIN fitted USING (feature) GROUP BY ALL
)
SELECT respondent_id, is_test, z['age'] AS age_z, z['gen_hlth'] AS gen_hlth_z, z['income'] AS income_z,
       z['education'] AS education_z, z['ment_hlth'] AS ment_hlth_z, z['bmi'] AS bmi_z, z['phys_hlth'] AS phys_hlth_z
FROM scaled
