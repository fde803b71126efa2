SELECT division, period,
       count(*) FILTER (NOT is_after) AS incidents_before,
       count(*) FILTER (is_after) AS incidents_after,
       incidents_after - incidents_before AS net_change
FROM (
    SELECT division, period, false AS is_after FROM incidents
    UNION ALL SELECT division, period, true FROM newest_feed_versions
    UNION ALL SELECT division, period, true
              FROM incidents ANTI JOIN newest_feed_versions USING (dr_no)
)
WHERE division IS NOT NULL AND period IS NOT NULL
GROUP BY division, period
