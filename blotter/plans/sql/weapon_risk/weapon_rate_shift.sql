WITH cells AS (
    SELECT division, year, premise_code, avg(flag_by_code) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY division, year) AS mix
    FROM dated_incidents GROUP BY division, year, premise_code
),
years AS (SELECT division, year, avg(flag_by_code) AS rate FROM dated_incidents GROUP BY ALL),
rate_effects AS (
    SELECT c.division, c.year, sum((c.rate - b.rate) * (c.mix + b.mix) / 2) AS effect
    FROM cells c JOIN cells b USING (division, premise_code)
    WHERE b.year = c.year - 1
    GROUP BY ALL
)
SELECT c.division, c.year, c.rate AS weapon_rate, c.rate - b.rate AS change,
       change - coalesce(effect, 0) AS mix_effect, coalesce(effect, 0) AS rate_effect
FROM years c
LEFT JOIN rate_effects USING (division, year)
JOIN years b ON b.division = c.division AND b.year = c.year - 1
