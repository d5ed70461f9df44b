SELECT search_name, id AS question_id, score, title
FROM (
  SELECT 'high_score' AS search_name, * FROM questions WHERE score > 20
  UNION ALL SELECT 'score_band', * FROM questions WHERE score BETWEEN 15 AND 50
  UNION ALL SELECT 'popular', * FROM questions WHERE view_count > 1000 AND score > 10
  UNION ALL SELECT 'busy', * FROM questions WHERE view_count > 500 AND answer_count > 2 AND score BETWEEN 5 AND 50
  UNION ALL SELECT 'tags_equal', * FROM questions WHERE strip_accents(lower(tags)) = '<diseno>'
  UNION ALL SELECT 'tags_prefix', * FROM questions WHERE strip_accents(lower(tags)) LIKE '<expresion%'
)
