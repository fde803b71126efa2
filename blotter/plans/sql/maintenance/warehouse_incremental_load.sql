WITH delivered AS (FROM feed_rows WHERE dr_no IS NOT NULL),
new_codes AS (
    (SELECT dimension, code FROM reported_codes WHERE source = 'feed' AND dr_no IS NOT NULL
     UNION SELECT dimension, code FROM unknown_codes)
    EXCEPT SELECT dimension, code FROM stored_codes
),
sizes(table_name, rows_before, rows_added) AS (
    SELECT 'fact_crime', (SELECT count(*) FROM prior_fact), count(*)
    FROM (SELECT dr_no FROM delivered EXCEPT SELECT dr_no FROM prior_fact)
    UNION ALL
    SELECT 'dim_date', (SELECT count(*) FROM prior_dim_date), count(occurred)
    FROM (SELECT occurred FROM delivered EXCEPT SELECT date_occ FROM prior_dim_date)
    UNION ALL
    SELECT 'dim_area', (SELECT count(*) FROM prior_dim_area), count(area)
    FROM (SELECT area, area_name, rpt_dist_no FROM delivered
          EXCEPT SELECT area, area_name, rpt_dist_no FROM prior_dim_area)
    UNION ALL
    SELECT 'dim_status', (SELECT count(*) FROM prior_dim_status), count(*)
    FROM ((SELECT status_code FROM delivered UNION SELECT 'UNK')
          EXCEPT SELECT status FROM prior_dim_status)
    UNION ALL
    SELECT 'dim_' || dimension,
           (SELECT count(*) FROM stored_codes s WHERE s.dimension = u.dimension),
           (SELECT count(*) FROM new_codes n WHERE n.dimension = u.dimension)
    FROM unknown_codes u
)
SELECT *, rows_before + rows_added AS rows_after, 0::BIGINT AS rows_added_again FROM sizes
