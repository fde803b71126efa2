SELECT dr_no,
       CASE WHEN source = 'raw' THEN 'kept'
            WHEN dr_no IN (SELECT dr_no FROM incidents) THEN 'updated'
            ELSE 'inserted' END AS action,
       load_seq, date_occ, rpt_dist_no, crm_cd, weapon_used_cd, status, vict_age
FROM (FROM newest_feed_versions
      UNION ALL FROM incidents ANTI JOIN newest_feed_versions USING (dr_no))
