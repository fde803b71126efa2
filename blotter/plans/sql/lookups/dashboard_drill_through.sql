SELECT 'offence' AS selection, * FROM prior_fact
WHERE crime_key IN (SELECT crime_key FROM prior_dim_crime WHERE crm_cd = -1)
UNION ALL
SELECT 'premise', * FROM prior_fact
WHERE premis_key IN (SELECT premis_key FROM prior_dim_premis WHERE premis_desc = 'TRAM CAR')
UNION ALL
SELECT 'weapon', * FROM prior_fact
WHERE weapon_key IN (SELECT weapon_key FROM prior_dim_weapon WHERE weapon_desc = 'SPOKEN MENACE')
UNION ALL
SELECT 'status', * FROM prior_fact
WHERE status_key IN (SELECT status_key FROM prior_dim_status WHERE status = 'YR')
UNION ALL
SELECT 'age', * FROM prior_fact WHERE age_group_key = 7
UNION ALL
SELECT 'combined', * FROM prior_fact
WHERE age_group_key = 2 AND premis_key IN (
    SELECT premis_key FROM prior_dim_premis WHERE premis_desc IN ('FOOTPATH', 'INFIRMARY'))
