WITH keyed(subject, primary_key, natural_key) AS (
    SELECT 'prior_fact', dr_no, NULL::VARCHAR FROM prior_fact
    UNION ALL SELECT 'prior_dim_date', date_key, date_occ::VARCHAR FROM prior_dim_date
    UNION ALL SELECT 'prior_dim_area', area_key, area || '/' || area_name || '/' || rpt_dist_no
              FROM prior_dim_area
    UNION ALL SELECT 'prior_dim_' || dimension, stored_key, code::VARCHAR FROM stored_codes
    UNION ALL SELECT 'prior_dim_status', status_key, status FROM prior_dim_status
),
names AS (SELECT unnest(['date', 'area', 'crime', 'premis', 'weapon', 'status']) AS name),
all_tables(subject) AS (SELECT 'prior_dim_' || name FROM names UNION ALL SELECT 'prior_fact'),
all_keys(key_name) AS (SELECT name || '_key' FROM names UNION ALL SELECT 'age_group_key'),
results(check_name, subject, violations) AS (
    SELECT 'primary_key', subject, count(keyed.subject) - count(DISTINCT primary_key)
    FROM all_tables LEFT JOIN keyed USING (subject) GROUP BY subject
    UNION ALL
    SELECT 'natural_key', subject, count(natural_key) - count(DISTINCT natural_key)
    FROM all_tables LEFT JOIN keyed USING (subject) WHERE subject <> 'prior_fact' GROUP BY subject
    UNION ALL
    SELECT 'null_key', key_name, count(k.key_name) - count(key_value)
    FROM all_keys LEFT JOIN stored_keys k USING (key_name) GROUP BY key_name
    UNION ALL
    SELECT 'orphan_key', key_name, count(key_value) - count(is_unknown)
    FROM all_keys LEFT JOIN stored_keys USING (key_name) GROUP BY key_name
    UNION ALL
    SELECT 'age_band', 'prior_fact', count(*)
    FROM prior_fact f LEFT JOIN age_bands b ON vict_age BETWEEN age_min AND age_max
    WHERE f.age_group_key IS DISTINCT FROM coalesce(b.age_group_key, 8)
    UNION ALL
    SELECT 'row_count', 'prior_fact',
           abs(count(*) - (SELECT count(DISTINCT dr_no) FROM raw_incidents))
    FROM prior_fact
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS accepted FROM results
