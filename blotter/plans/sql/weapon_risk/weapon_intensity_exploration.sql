SELECT premise, count(*) AS incidents, sum(flag_by_desc)::BIGINT AS weapon_incidents,
       avg(flag_by_desc) AS weapon_rate,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank, count(*) > 1000 AS reliable,
       avg(flag_by_desc) FILTER (division IS NOT NULL AND division_incidents > 45000) AS focus_rate
FROM described_incidents
WHERE premise IS NOT NULL
GROUP BY premise
