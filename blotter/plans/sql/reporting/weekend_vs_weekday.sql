SELECT if(dayname(occurred) IN ('Saturday', 'Sunday'), 'weekend', 'weekday') AS day_type,
       count(*) AS incidents, count(DISTINCT occurred) AS days,
       count(*) / count(DISTINCT occurred) AS incidents_per_day
FROM incidents
WHERE occurred IS NOT NULL
GROUP BY 1
