WITH routes AS (
  SELECT user_id AS user_a, partner_id AS user_b, 1 AS distance FROM links
  UNION
  SELECT x.user_id, y.partner_id, 2 FROM links x JOIN links y ON y.user_id = x.partner_id
  UNION
  SELECT x.user_id, z.partner_id, 3
  FROM links x JOIN links y ON y.user_id = x.partner_id JOIN links z ON z.user_id = y.partner_id
  WHERE NOT (x.user_id = z.user_id AND x.partner_id = z.partner_id)
), candidates AS (
  SELECT user_a, user_b, distance, list(a.tag ORDER BY a.tag) AS common_tags, count(*)::INT AS n_common
  FROM routes JOIN interests a ON a.user_id = user_a JOIN interests b ON b.user_id = user_b AND b.tag = a.tag
  WHERE user_a < user_b GROUP BY ALL HAVING count(*) >= 2
)
SELECT *, (row_number() OVER (ORDER BY n_common DESC, distance, user_a, user_b))::INT AS place
FROM candidates QUALIFY place <= 20
