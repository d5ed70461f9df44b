SELECT year(creation_date)::INT AS ask_year, tag, count(*) AS n_questions
FROM (SELECT creation_date, unnest(names) AS tag FROM questions) GROUP BY ALL
