SELECT * EXCLUDE (found), coalesce(found, false) AS found
FROM (SELECT DISTINCT dr_no FROM incident_feed WHERE dr_no IS NOT NULL)
LEFT JOIN (SELECT *, true AS found FROM prior_fact) USING (dr_no)
