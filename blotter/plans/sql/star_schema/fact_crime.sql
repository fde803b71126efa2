WITH codes AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY is_added, code) AS member_key
    FROM coded_members
),
numbered AS (
    SELECT DISTINCT load_seq,
           dense_rank() OVER (ORDER BY occurred NULLS LAST) AS date_number,
           dense_rank() OVER (
               ORDER BY area NULLS LAST, area_name NULLS LAST, rpt_dist_no NULLS LAST
           ) AS area_number,
           dense_rank() OVER (ORDER BY status_is_added, status_code) AS status_key
    FROM (SELECT *, count(status) OVER (PARTITION BY status_code) = 0 AS status_is_added
          FROM raw_rows)
)
SELECT dr_no,
       if(occurred IS NULL, NULL, date_number) AS date_key,
       if(division IS NULL, NULL, area_number) AS area_key,
       c.member_key AS crime_key, p.member_key AS premis_key, w.member_key AS weapon_key,
       status_key, age_group_key, time_occ, vict_age, vict_sex, vict_descent, lat, lon,
       crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, occurred AS date_occ,
       if(division IS NULL, NULL, area) AS area, division AS area_name,
       if(division IS NULL, NULL, rpt_dist_no) AS rpt_dist_no, offence_code AS crm_cd,
       premise_code AS premis_cd, weapon_code AS weapon_used_cd, status_code AS status
FROM incidents
JOIN numbered USING (load_seq)
JOIN codes c ON c.dimension = 'crime' AND c.code = offence_code
JOIN codes p ON p.dimension = 'premis' AND p.code = premise_code
JOIN codes w ON w.dimension = 'weapon' AND w.code = weapon_code
