SELECT tag, user_id, expertise, (row_number() OVER (PARTITION BY tag ORDER BY expertise DESC, user_id))::INT AS place
FROM expertise e WHERE expertise > 0 QUALIFY place <= 5
