SELECT coalesce(i.dr_no, f.dr_no) AS dr_no,
       CASE WHEN count(f.dr_no) = 0 THEN 'missing'
            WHEN count(i.dr_no) = 0 THEN 'extra'
            WHEN bool_and(
                (i.time_occ, i.vict_age, i.vict_sex, i.vict_descent, i.lat, i.lon,
                 i.crm_cd_1, i.crm_cd_2, i.crm_cd_3, i.crm_cd_4)
                IS NOT DISTINCT FROM
                (f.time_occ, f.vict_age, f.vict_sex, f.vict_descent, f.lat, f.lon,
                 f.crm_cd_1, f.crm_cd_2, f.crm_cd_3, f.crm_cd_4)) THEN 'same'
            ELSE 'changed' END AS state,
       count(f.dr_no) AS stored_rows
FROM incidents i
FULL JOIN (FROM prior_fact WHERE dr_no IS NOT NULL) f ON i.dr_no = f.dr_no
GROUP BY 1
