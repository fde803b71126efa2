SELECT year, division, offence_code AS crm_cd, status_code AS status, count(*) AS facts
FROM incidents
GROUP BY ALL
