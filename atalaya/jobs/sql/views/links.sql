WITH helped AS (
  SELECT DISTINCT a.owner_user_id AS helper, q.owner_user_id AS asker
  FROM answers a JOIN questions q ON a.parent_id = q.id
  WHERE a.owner_user_id <> q.owner_user_id
)
SELECT x.helper AS user_id, x.asker AS partner_id
FROM helped x JOIN helped y ON x.helper = y.asker AND x.asker = y.helper
