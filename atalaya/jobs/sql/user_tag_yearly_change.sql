WITH uses AS (
  SELECT display_name AS user_name, unnest(string_split(regexp_replace(tags, '^<|>$', '', 'g'), '><')) AS tag,
         strftime(q.creation_date, '%Y') AS ask_year
  FROM questions q JOIN qa_users u ON u.id = owner_user_id
)
SELECT *, count(*) AS n_questions,
       coalesce(count(*) - lag(count(*)) OVER (PARTITION BY user_name, tag ORDER BY ask_year), 0) AS yearly_change
FROM uses GROUP BY user_name, tag, ask_year
