WITH keyed(table_name, "primary", "natural") AS (
    SELECT 'prior_fact', dr_no::VARCHAR, NULL FROM prior_fact
    UNION ALL SELECT 'prior_dim_date', date_key, date_occ::VARCHAR FROM prior_dim_date
    UNION ALL SELECT 'prior_dim_area', area_key, area || ',' || rpt_dist_no || ',' || area_name
              FROM prior_dim_area
    UNION ALL SELECT 'prior_dim_' || dimension, stored_key, code FROM stored_codes
    UNION ALL SELECT 'prior_dim_status', status_key, status FROM prior_dim_status
),
held AS (
    SELECT table_name, key_name, key_value, count(*) AS n
    FROM keyed UNPIVOT INCLUDE NULLS (key_value FOR key_name IN ("primary", "natural"))
    GROUP BY ALL
),
expected(table_name, key_name) AS (
    SELECT 'prior_fact', 'primary'
    UNION ALL
    SELECT 'prior_dim_' || name, unnest(['primary', 'natural'])
    FROM unnest(['date', 'area', 'crime', 'premis', 'weapon', 'status']) AS dimensions(name)
)
SELECT table_name, key_name, count(key_value) FILTER (n > 1) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (key_value IS NOT NULL), 0)::BIGINT AS surplus_rows,
       coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS null_keys,
       duplicate_keys = 0 AND (key_name = 'natural' OR null_keys = 0) AS passed
FROM expected LEFT JOIN held USING (table_name, key_name)
GROUP BY table_name, key_name
