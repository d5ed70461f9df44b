SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_questions
FROM tagged_questions a JOIN tagged_questions b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL
