WITH members AS (
    SELECT 'date_key' AS key_name, date_key AS key_value, [date_occ::TEXT] AS natural_key
    FROM prior_dim_date
    UNION ALL SELECT 'area_key', area_key, [area::TEXT, area_name, rpt_dist_no::TEXT]
              FROM prior_dim_area
    UNION ALL SELECT dimension || '_key', stored_key, [code::TEXT] FROM stored_codes
    UNION ALL SELECT 'status_key', status_key, [status] FROM prior_dim_status
),
survivors AS (
    SELECT key_name, key_value, min(key_value) OVER (PARTITION BY key_name, natural_key) AS survivor
    FROM members
),
unknown_keys AS (
    SELECT key_name,
           coalesce(min(key_value) FILTER (natural_key[1] = code), greatest(max(key_value), 0) + 1)
               AS unknown_key
    FROM (VALUES ('crime_key', '-1'), ('premis_key', '-1'), ('weapon_key', '-1'),
                 ('status_key', 'UNK')) AS codes(key_name, code)
    LEFT JOIN members USING (key_name)
    GROUP BY key_name
),
facts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS fact_id FROM prior_fact WHERE dr_no IS NOT NULL
),
sound_keys AS (
    SELECT fact_id, key_name, key_value, coalesce(survivor, unknown_key) AS sound_key
    FROM (FROM facts UNPIVOT INCLUDE NULLS (key_value FOR key_name IN (
        date_key, area_key, crime_key, premis_key, weapon_key, status_key)))
    LEFT JOIN survivors USING (key_name, key_value)
    LEFT JOIN unknown_keys USING (key_name)
    UNION ALL
    SELECT fact_id, 'age_group_key', f.age_group_key, coalesce(b.age_group_key, 8)
    FROM facts f LEFT JOIN age_bands b ON vict_age BETWEEN age_min AND age_max
),
repaired AS (
    SELECT f.* EXCLUDE (fact_id) REPLACE (
               k['date_key'] AS date_key, k['area_key'] AS area_key, k['crime_key'] AS crime_key,
               k['premis_key'] AS premis_key, k['weapon_key'] AS weapon_key,
               k['status_key'] AS status_key, k['age_group_key'] AS age_group_key),
           repairs
    FROM facts f
    JOIN (SELECT fact_id, map_from_entries(list((key_name, sound_key))) AS k,
                 count(*) FILTER (key_value IS DISTINCT FROM sound_key) AS repairs
          FROM sound_keys GROUP BY fact_id) USING (fact_id)
)
SELECT * EXCLUDE (repairs)
FROM repaired
QUALIFY row_number() OVER (
    PARTITION BY dr_no
    ORDER BY repairs, date_key, area_key, crime_key, premis_key, weapon_key, status_key,
             age_group_key, time_occ, vict_age, vict_sex, vict_descent, lat, lon,
             crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4) = 1
