SELECT row_number() OVER (ORDER BY area, area_name NULLS LAST, rpt_dist_no NULLS LAST) AS area_key,
       area, area_name, rpt_dist_no
FROM raw_incidents
WHERE area IS NOT NULL
GROUP BY area, area_name, rpt_dist_no
