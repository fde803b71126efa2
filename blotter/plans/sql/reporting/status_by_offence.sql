SELECT offence_code AS crm_cd, status_code AS status, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY offence_code) AS share
FROM incidents
GROUP BY offence_code, status_code
