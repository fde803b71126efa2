SELECT DISTINCT rpt_dist_no, area FROM raw_incidents WHERE rpt_dist_no IS NOT NULL
