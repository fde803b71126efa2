SELECT division, count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share
FROM incidents
GROUP BY division
