SELECT premise, count(*) AS incidents, sum(flag_by_desc)::BIGINT AS weapon_incidents,
       avg(flag_by_desc) AS weapon_rate
FROM stored_incidents
WHERE premise IS NOT NULL
GROUP BY premise
