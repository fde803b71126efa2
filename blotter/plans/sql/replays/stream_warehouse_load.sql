SELECT dr_no, occurred AS date_occ, if(division IS NULL, NULL, area) AS area,
       division AS area_name, if(division IS NULL, NULL, rpt_dist_no) AS rpt_dist_no,
       offence_code AS crm_cd, premise_code AS premis_cd, weapon_code AS weapon_used_cd,
       status_code AS status, age_group_key
FROM feed_incidents ANTI JOIN prior_fact USING (dr_no)
