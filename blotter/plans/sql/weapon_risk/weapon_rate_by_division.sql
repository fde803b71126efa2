SELECT division, count(*) AS incidents, sum(flag_by_desc)::BIGINT AS weapon_incidents,
       avg(flag_by_desc) AS weapon_rate, avg(flag_by_code) AS recorded_rate,
       count(*) > 45000 AS large
FROM described_incidents
WHERE division IS NOT NULL
GROUP BY division
