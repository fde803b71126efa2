SELECT *, count(*) AS copies FROM incident_feed GROUP BY ALL
