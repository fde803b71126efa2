SELECT premise, count(*) AS incidents, (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank
FROM stored_incidents
WHERE premise IS NOT NULL
GROUP BY premise
