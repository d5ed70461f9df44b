SELECT repair_id, arg_max(workshop_id, move_id) AS workshop_id, arg_max(vehicle_id, move_id) AS vehicle_id,
       arg_max(repair_opened_at, move_id) AS opened, max(repair_closed_at) AS closed, max(moved_at) AS last_issue
FROM stock_moves
WHERE repair_id IS NOT NULL AND vehicle_id IS NOT NULL AND repair_opened_at IS NOT NULL
GROUP BY repair_id
