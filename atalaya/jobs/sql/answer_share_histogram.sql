SELECT k::INT AS bin_no,
       CASE k WHEN 0 THEN '0%' WHEN 12 THEN '100%' ELSE format('{}-{}%', 9 * k - 8, 9 * k) END AS bin_label,
       (SELECT count(*) FROM (SELECT 100 * n_answers / greatest(n_posts, 1) AS p FROM user_post_counts)
        WHERE CASE k WHEN 0 THEN p = 0 WHEN 12 THEN p = 100 ELSE p > 0 AND 9 * (k - 1) <= p AND p < 9 * k END
       ) AS n_users
FROM range(13) bins(k)
