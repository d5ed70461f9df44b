SELECT slot, if(wanted, 'yes', 'no') AS answer,
       100 * avg(((arrival_delay_min BETWEEN -5 AND 5) = wanted)::INT) AS pct_punctual,
       100 * avg(((arrival_delay_min > 15) = wanted)::INT) AS pct_severe,
       100 * avg((operated = wanted)::INT) AS pct_operated,
       100 * avg(((occupancy_pct > 90) = wanted)::INT) AS pct_saturated
FROM (SELECT *, unnest([true, false]) AS wanted FROM trips) GROUP BY ALL
