SELECT line_id, strftime(service_date, '%Y-%m') AS year_month,
       avg(100 * (arrival_delay_min > 15)::INT) AS pct_severe,
       avg(occupancy_pct) FILTER (day_type = 'working') AS working_day_occupancy,
       avg(100 * operated::INT) AS pct_operated, pct_severe <= 1 AS severe_goal_met,
       round(working_day_occupancy, 6) <= 75 AS occupancy_goal_met, pct_operated >= 99.5 AS operated_goal_met
FROM trips GROUP BY line_id, year_month
