SELECT offence_code AS crm_cd, count(*) AS incidents,
       quantile_disc(vict_age, 0.25) AS p25, quantile_disc(vict_age, 0.5) AS p50,
       quantile_disc(vict_age, 0.75) AS p75, quantile_disc(vict_age, 0.9) AS p90
FROM incidents
WHERE vict_age BETWEEN 0 AND 200
GROUP BY offence_code
