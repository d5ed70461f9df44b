SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY n_friends DESC, tag))::INT AS place
FROM (SELECT l.user_id, tag, count(*) AS n_friends FROM links l JOIN interests i ON i.user_id = partner_id GROUP BY ALL)
ANTI JOIN interests USING (user_id, tag)
