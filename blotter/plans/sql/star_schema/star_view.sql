SELECT dr_no, date_occ, year, month, day, day_of_week, area, area_name, rpt_dist_no,
       crm_cd, crm_cd_desc, premis_cd, premis_desc, weapon_used_cd, weapon_desc,
       status, status_desc, age_group_label, time_occ, vict_age, vict_sex, vict_descent,
       lat, lon, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4
FROM stored_view
