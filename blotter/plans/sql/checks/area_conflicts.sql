WITH written AS (
    SELECT area, area_name, rpt_dist_no, count(*) AS raw_rows FROM raw_incidents GROUP BY ALL
),
numbered AS (
    SELECT *, coalesce((SELECT area FROM written o
                        WHERE o.rpt_dist_no = w.rpt_dist_no AND o.area IS NOT NULL
                        GROUP BY area ORDER BY sum(raw_rows) DESC, area LIMIT 1),
                       area) AS suggested_area
    FROM written w
),
named AS (
    SELECT *, (SELECT area_name FROM written o
               WHERE o.area = n.suggested_area AND o.area_name IS NOT NULL
               GROUP BY area_name ORDER BY sum(raw_rows) DESC, area_name LIMIT 1) AS suggested_name
    FROM numbered n
)
SELECT area, area_name, rpt_dist_no, raw_rows,
       CASE WHEN area IS NULL THEN 'no_area'
            WHEN area <> suggested_area THEN 'other_area'
            WHEN area_name IS NULL THEN 'no_name'
            WHEN area_name <> suggested_name THEN 'other_name'
            WHEN rpt_dist_no IS NULL THEN 'no_district' END AS fault,
       suggested_area, suggested_name
FROM named
WHERE fault IS NOT NULL
