SELECT (SELECT count(*) FROM raw_rows) AS raw_rows,
       count(*) AS fact_rows,
       (SELECT count(DISTINCT occurred) FROM raw_rows) AS date_rows,
       (SELECT count(DISTINCT (area, area_name, rpt_dist_no)) FROM raw_rows WHERE area IS NOT NULL)
           AS area_rows,
       (SELECT count(*) FROM coded_members WHERE dimension = 'crime') AS crime_rows,
       (SELECT count(*) FROM coded_members WHERE dimension = 'premis') AS premis_rows,
       (SELECT count(*) FROM coded_members WHERE dimension = 'weapon') AS weapon_rows,
       (SELECT count(DISTINCT nullif(status_code, 'UNK')) + 1 FROM raw_rows) AS status_rows,
       8::BIGINT AS age_group_rows,
       count(*) - count(occurred) AS date_null,
       count(*) - count(division) AS area_null,
       0::BIGINT AS crime_null, 0::BIGINT AS premis_null, 0::BIGINT AS weapon_null,
       0::BIGINT AS status_null, 0::BIGINT AS age_group_null,
       count(*) FILTER (age_group_key = 8) AS rows_mapped_to_unknown_age
FROM incidents
