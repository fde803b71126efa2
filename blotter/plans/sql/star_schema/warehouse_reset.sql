SELECT 'fact_crime' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM prior_fact
UNION ALL SELECT 'dim_date', count(*), 0 FROM prior_dim_date
UNION ALL SELECT 'dim_area', count(*), 0 FROM prior_dim_area
UNION ALL SELECT 'dim_crime', count(*), 0 FROM prior_dim_crime
UNION ALL SELECT 'dim_premis', count(*), 0 FROM prior_dim_premis
UNION ALL SELECT 'dim_weapon', count(*), 0 FROM prior_dim_weapon
UNION ALL SELECT 'dim_status', count(*), 0 FROM prior_dim_status
UNION ALL SELECT 'dim_age_group', count(*), count(*) FROM age_bands
