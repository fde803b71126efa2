WITH facts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS fact_id FROM prior_fact WHERE dr_no IS NOT NULL
),
offences AS (
    SELECT fact_id, dr_no, code, min(slot) AS first_slot
    FROM (FROM facts UNPIVOT (code FOR slot IN (crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4)))
    GROUP BY ALL
)
SELECT dr_no, (row_number() OVER (PARTITION BY fact_id ORDER BY first_slot))::INT AS position,
       code AS crm_cd,
       (SELECT min(crime_key) FROM prior_dim_crime m WHERE m.crm_cd = code) AS crime_key,
       1 / count(*) OVER (PARTITION BY fact_id) AS weight
FROM offences
