SELECT user_id AS user_a, partner_id AS user_b FROM links WHERE user_id < partner_id
