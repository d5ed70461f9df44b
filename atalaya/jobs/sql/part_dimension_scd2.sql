WITH observations AS (
  SELECT *, concat_ws('|', abc_class, unit_cost, supplier_id) AS state
  FROM moves WHERE abc_class IS NOT NULL AND unit_cost IS NOT NULL AND supplier_id IS NOT NULL
  QUALIFY move_id = max(move_id) OVER (PARTITION BY part_id, moved_at)
), starts AS (
  FROM observations QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY part_id ORDER BY moved_at)
), suppliers AS (
  SELECT supplier_id, last(supplier_name ORDER BY moved_at, move_id) AS name
  FROM moves WHERE supplier_name IS NOT NULL GROUP BY ALL
)
SELECT part_id, (row_number() OVER life)::INT AS version_no, abc_class, unit_cost, supplier_id, name AS supplier_name,
       moved_at AS valid_from, lead(moved_at) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM starts LEFT JOIN suppliers USING (supplier_id)
WINDOW life AS (PARTITION BY part_id ORDER BY moved_at)
