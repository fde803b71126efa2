WITH runs(run, first_year, last_year, premise_limit, division_limit) AS (
    VALUES ('all', -9999, 9999, 0, 0), ('study', 2020, 2025, 2000, 45000),
           ('chosen', 2020, 2021, 50, 100)
),
run_facts AS (
    SELECT *, count(*) OVER (PARTITION BY run, premise) AS premise_total,
           count(*) OVER (PARTITION BY run, division) AS division_total
    FROM stored_incidents JOIN runs ON year(date_occ) BETWEEN first_year AND last_year
),
swings AS (
    SELECT run, division, count(*)::INT AS months, stddev_samp(n) / avg(n) AS volatility_index
    FROM (SELECT run, division, date_trunc('month', date_occ), count(*) AS n
          FROM run_facts GROUP BY ALL)
    GROUP BY ALL
)
SELECT run, division, premise, count(*) AS incidents,
       avg((coalesce(weapon_used_cd, -1) <> -1)::INT) AS weapon_rate, months, volatility_index
FROM run_facts JOIN swings USING (run, division)
WHERE premise IS NOT NULL AND premise_total > premise_limit AND division_total > division_limit
GROUP BY ALL
