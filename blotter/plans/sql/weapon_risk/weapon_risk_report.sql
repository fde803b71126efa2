SELECT premise, division, count(*) AS incidents, sum(flag_by_code)::BIGINT AS weapon_incidents,
       avg(flag_by_code) AS weapon_rate, premise_rate, premise_incidents > 2000 AS premise_kept,
       division_incidents > 45000 AS division_kept
FROM (SELECT *, avg(flag_by_code) OVER (PARTITION BY premise) AS premise_rate
      FROM described_incidents)
WHERE premise IS NOT NULL AND division IS NOT NULL
GROUP BY ALL
