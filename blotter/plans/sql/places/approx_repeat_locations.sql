SELECT lat, lon, count(*) AS incidents
FROM incidents
WHERE located
GROUP BY lat, lon
QUALIFY 1000 * count(*) > sum(count(*)) OVER ()
