WITH
-- Every line below a header, cut at the commas that lie outside quotes.
split_lines AS (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS v
    FROM extract_lines
    WHERE line_no <> 1
),
number_fields(place, name, kind) AS (
    VALUES (1, 'dr_no', 'bigint'), (3, 'time_occ', 'int'), (4, 'area', 'int'),
           (6, 'rpt_dist_no', 'int'), (7, 'crm_cd', 'int'), (9, 'premis_cd', 'int'),
           (11, 'weapon_used_cd', 'int'), (15, 'vict_age', 'int'), (18, 'lat', 'double'),
           (19, 'lon', 'double'), (20, 'crm_cd_1', 'int'), (21, 'crm_cd_2', 'int'),
           (22, 'crm_cd_3', 'int'), (23, 'crm_cd_4', 'int')
),
bad_numbers AS (
    SELECT line_id, arg_min(name, place) AS first_bad
    FROM (SELECT line_id, unnest(v) AS field, generate_subscripts(v, 1) AS place FROM split_lines)
    JOIN number_fields USING (place)
    WHERE field <> '' AND NOT CASE kind
        WHEN 'double' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                           AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) NOT NULL
        ELSE regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) NOT NULL END
    GROUP BY line_id
),
checked_lines AS (
    SELECT *,
           CASE WHEN NOT well_quoted THEN 'quoting'
                WHEN len(v) <> 23 THEN 'field_count'
                WHEN coalesce(v[1], '') = '' THEN 'no_dr_no'
                WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason
    FROM split_lines LEFT JOIN bad_numbers USING (line_id)
),
extract_reports AS (
    SELECT line_id AS load_seq, try_cast(v[1] AS BIGINT) AS dr_no, v[2] AS date_occ,
           try_cast(v[3] AS INT) AS time_occ, try_cast(v[4] AS INT) AS area, v[5] AS area_name,
           try_cast(v[6] AS INT) AS rpt_dist_no, try_cast(v[7] AS INT) AS crm_cd,
           v[8] AS crm_cd_desc, try_cast(v[9] AS INT) AS premis_cd, v[10] AS premis_desc,
           try_cast(v[11] AS INT) AS weapon_used_cd, v[12] AS weapon_desc, v[13] AS status,
           v[14] AS status_desc, try_cast(v[15] AS INT) AS vict_age, v[16] AS vict_sex,
           v[17] AS vict_descent, try_cast(v[18] AS DOUBLE) AS lat,
           try_cast(v[19] AS DOUBLE) AS lon, try_cast(v[20] AS INT) AS crm_cd_1,
           try_cast(v[21] AS INT) AS crm_cd_2, try_cast(v[22] AS INT) AS crm_cd_3,
           try_cast(v[23] AS INT) AS crm_cd_4
    FROM checked_lines
    WHERE reason IS NULL
),
age_bands(age_group_key, age_group_label, age_min, age_max) AS (
    VALUES (1::BIGINT, '0-17', 0, 17), (2, '18-24', 18, 24), (3, '25-34', 25, 34),
           (4, '35-44', 35, 44), (5, '45-54', 45, 54), (6, '55-64', 55, 64), (7, '65+', 65, 200),
           (8, 'UNKNOWN / NOT PROVIDED', -1, -1)
),
-- The rows of all three sources as written, followed by their cleaned values.
cleaned AS NOT MATERIALIZED (
    SELECT r.*,
           CASE WHEN regexp_matches(date_occ, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( |$)')
                 AND split_part(date_occ, ' ', 1) NOT LIKE '%/0000'
                THEN try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y')::DATE END AS occurred,
           year(occurred)::INT AS year,
           month(occurred)::INT AS month,
           (100 * year(occurred) + month(occurred))::INT AS period,
           CASE WHEN area IS NOT NULL AND rpt_dist_no IS NOT NULL THEN area_name END AS division,
           coalesce(crm_cd, -1) AS offence_code,
           coalesce(premis_cd, -1) AS premise_code,
           coalesce(weapon_used_cd, -1) AS weapon_code,
           (coalesce(weapon_used_cd, -1) <> -1)::INT AS flag_by_code,
           coalesce(trim(upper(status), ' '), 'UNK') AS status_code,
           coalesce(age_group_key, 8) AS age_group_key,
           abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) AS located
    FROM (
        SELECT 'raw' AS source, * FROM raw_incidents
        UNION ALL BY NAME SELECT 'feed' AS source, * FROM incident_feed
        UNION ALL BY NAME SELECT 'extract' AS source, * FROM extract_reports
    ) r
    LEFT JOIN age_bands ON vict_age BETWEEN age_min AND age_max
),
raw_rows AS (FROM cleaned WHERE source = 'raw'),
feed_rows AS (FROM cleaned WHERE source = 'feed'),
incidents AS (
    FROM raw_rows QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY load_seq) = 1
),
feed_incidents AS (
    FROM feed_rows WHERE dr_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY load_seq) = 1
),
newest_feed_versions AS (
    FROM feed_rows WHERE dr_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dr_no ORDER BY entered_at DESC NULLS LAST, load_seq DESC) = 1
),
dated_incidents AS (FROM incidents WHERE division IS NOT NULL AND year IS NOT NULL),
-- Every division with each month from the first to the last that has a tenth of a typical one.
covered_calendar AS (
    WITH city AS (SELECT 12 * year + month - 1 AS n, count(*) AS c FROM dated_incidents GROUP BY n),
    months AS (
        SELECT unnest(range(min(n), max(n) + 1)) AS n
        FROM city WHERE c >= 0.1 * (SELECT sum(c * c) / sum(c) FROM city)
    )
    SELECT division, n, (n // 12)::INT AS year, (n % 12 + 1)::INT AS month
    FROM months, (SELECT DISTINCT division FROM dated_incidents)
),
studied AS (FROM dated_incidents WHERE year BETWEEN 2020 AND 2025),
division_periods AS (SELECT division, period, count(*) AS incidents FROM studied GROUP BY ALL),
division_seasons AS (SELECT division, month, count(*) AS incidents FROM studied GROUP BY ALL),
reported_codes AS NOT MATERIALIZED (
    FROM (
        SELECT source, dr_no,
               unnest(['crime', 'premis', 'weapon']) AS dimension,
               unnest([crm_cd, premis_cd, weapon_used_cd]) AS code,
               unnest([crm_cd_desc, premis_desc, weapon_desc]) AS description
        FROM cleaned
    )
    WHERE code IS NOT NULL
),
raw_votes AS (
    SELECT *, rank() OVER (
               PARTITION BY dimension, code ORDER BY votes DESC, description NULLS LAST) AS place
    FROM (SELECT dimension, code, description, count(*) AS votes
          FROM reported_codes WHERE source = 'raw' GROUP BY ALL)
),
unknown_codes AS (
    SELECT unnest(['crime', 'premis', 'weapon']) AS dimension, -1 AS code,
           'UNKNOWN / NOT PROVIDED' AS description
),
coded_members AS (
    SELECT dimension, code, description, false AS is_added FROM raw_votes WHERE place = 1
    UNION ALL
    SELECT *, true FROM unknown_codes ANTI JOIN raw_votes USING (dimension, code)
),
described_incidents AS (
    SELECT i.*, p.description AS premise, w.description AS weapon,
           coalesce(w.description <> '' AND upper(w.description) NOT LIKE 'UNKNOWN%', false)::INT
               AS flag_by_desc,
           count(*) OVER (PARTITION BY p.description) AS premise_incidents,
           count(*) OVER (PARTITION BY division) AS division_incidents
    FROM incidents i
    JOIN coded_members p ON p.dimension = 'premis' AND p.code = premise_code
    JOIN coded_members w ON w.dimension = 'weapon' AND w.code = weapon_code
),
high_volume_incidents AS (
    FROM described_incidents
    WHERE premise IS NOT NULL AND premise_incidents > 1000 AND division IS NOT NULL
      AND division_incidents > least(45000, 0.04 * (SELECT count(*) FROM incidents))
),
-- The stored star.
stored_view AS (
    FROM prior_fact
    LEFT JOIN prior_dim_date USING (date_key)
    LEFT JOIN prior_dim_area USING (area_key)
    LEFT JOIN prior_dim_crime USING (crime_key)
    LEFT JOIN prior_dim_premis USING (premis_key)
    LEFT JOIN prior_dim_weapon USING (weapon_key)
    LEFT JOIN prior_dim_status USING (status_key)
    LEFT JOIN age_bands USING (age_group_key)
),
stored_codes(dimension, stored_key, code, description) AS (
    SELECT 'crime', * FROM prior_dim_crime
    UNION ALL SELECT 'premis', * FROM prior_dim_premis
    UNION ALL SELECT 'weapon', * FROM prior_dim_weapon
),
first_stored_codes AS (
    FROM stored_codes QUALIFY stored_key = min(stored_key) OVER (PARTITION BY dimension, code)
),
stored_incidents AS (
    SELECT *, premis_desc AS premise, weapon_desc AS weapon, area_name AS division,
           coalesce(weapon_desc <> '' AND upper(weapon_desc) NOT LIKE 'UNKNOWN%', false)::INT
               AS flag_by_desc
    FROM stored_view
),
stored_periods AS (
    SELECT division, (100 * year(date_occ) + month(date_occ))::INT AS period, count(*) AS incidents
    FROM stored_incidents
    WHERE division IS NOT NULL AND date_occ IS NOT NULL
    GROUP BY ALL
),
stored_members(key_name, key_value, is_unknown) AS (
    SELECT 'date_key', date_key, false FROM prior_dim_date
    UNION ALL SELECT 'area_key', area_key, false FROM prior_dim_area
    UNION ALL SELECT dimension || '_key', stored_key, code IS NOT DISTINCT FROM -1 FROM stored_codes
    UNION ALL SELECT 'status_key', status_key, status IS NOT DISTINCT FROM 'UNK'
              FROM prior_dim_status
    UNION ALL SELECT 'age_group_key', age_group_key, age_group_key = 8 FROM age_bands
),
-- Seven rows per stored fact. is_unknown is null where the key has no member.
stored_keys AS (
    SELECT dr_no, key_name, key_value, is_unknown
    FROM (FROM prior_fact UNPIVOT INCLUDE NULLS (key_value FOR key_name IN (
        date_key, area_key, crime_key, premis_key, weapon_key, status_key, age_group_key)))
    LEFT JOIN stored_members USING (key_name, key_value)
),
raw_rows_with_stored_keys AS (
    SELECT load_seq, dr_no,
           (SELECT min(date_key) FROM prior_dim_date m WHERE m.date_occ = occurred) AS date_key,
           (SELECT min(area_key) FROM prior_dim_area m
            WHERE m.area = r.area AND m.area_name = division AND m.rpt_dist_no = r.rpt_dist_no)
               AS area_key,
           (SELECT min(crime_key) FROM prior_dim_crime m WHERE m.crm_cd = offence_code)
               AS crime_key,
           (SELECT min(premis_key) FROM prior_dim_premis m WHERE m.premis_cd = premise_code)
               AS premis_key,
           (SELECT min(weapon_key) FROM prior_dim_weapon m WHERE m.weapon_used_cd = weapon_code)
               AS weapon_key,
           (SELECT min(status_key) FROM prior_dim_status m WHERE m.status = status_code)
               AS status_key,
           age_group_key
    FROM raw_rows r
)
