SELECT dr_no, source = 'feed' AS added, load_seq, date_occ, rpt_dist_no, crm_cd, weapon_used_cd,
       status, vict_age
FROM (FROM incidents UNION ALL FROM feed_incidents ANTI JOIN incidents USING (dr_no))
