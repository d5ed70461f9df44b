SELECT line_id, left(line, 2) AS prefix,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line[3:] || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
FROM qa_dump_lines
WHERE regexp_full_match(line[3:] || ',', '(("([^"]|"")*"|[^",]*),)*')
