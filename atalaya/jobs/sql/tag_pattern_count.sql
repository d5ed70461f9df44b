SELECT count(*) AS n_uses, count(DISTINCT id) AS n_questions FROM tagged_questions WHERE tag IN ('java', 'c++')
