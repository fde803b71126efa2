WITH cells AS (
    SELECT premise_code, division, count(*) AS n, sum(flag_by_code)::BIGINT AS k, k / n AS p,
           1.96::DOUBLE AS z
    FROM incidents
    WHERE division IS NOT NULL
    GROUP BY premise_code, division
)
SELECT premise_code AS premis_cd, division, n AS incidents, k AS weapon_incidents, p AS weapon_rate,
       if(k = 0, 0, (p + z * z / (2 * n) - reach) / (1 + z * z / n)) AS rate_low,
       if(k = n, 1, (p + z * z / (2 * n) + reach) / (1 + z * z / n)) AS rate_high,
       sum(k) OVER citywide / sum(n) OVER citywide AS city_rate,
       CASE WHEN rate_low > city_rate THEN 'higher'
            WHEN rate_high < city_rate THEN 'lower'
            ELSE 'unclear' END AS verdict
FROM (SELECT *, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach FROM cells)
WINDOW citywide AS (PARTITION BY premise_code)
