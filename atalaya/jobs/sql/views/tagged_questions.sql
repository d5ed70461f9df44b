SELECT *, unnest(list_distinct(names)) AS tag FROM questions
