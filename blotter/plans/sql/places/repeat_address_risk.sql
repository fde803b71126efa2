SELECT offence_code AS crm_cd, count(*) AS incidents, count(*) FILTER (gap <= 28) AS repeats,
       repeats / count(*) AS repeat_rate
FROM (
    SELECT offence_code,
           occurred - lag(occurred) OVER (PARTITION BY offence_code, lat, lon ORDER BY occurred)
               AS gap
    FROM incidents WHERE located AND occurred IS NOT NULL
)
GROUP BY offence_code
