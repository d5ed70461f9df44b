SELECT DISTINCT *, moved_at::DATE AS day FROM stock_moves
