SELECT division, period, count(*) AS incidents,
       avg(count(*)) OVER (PARTITION BY division) - count(*) AS capacity_gap
FROM feed_incidents
WHERE division IS NOT NULL AND period IS NOT NULL
GROUP BY division, period
