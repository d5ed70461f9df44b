SELECT * FROM ranked_hits
