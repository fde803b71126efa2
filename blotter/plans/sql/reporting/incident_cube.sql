SELECT grouping(year) = 0 AS by_year, grouping(area_name) = 0 AS by_division,
       grouping(premis_desc) = 0 AS by_premise, year, area_name AS division,
       premis_desc AS premise, count(*) AS incidents,
       count(*) FILTER (weapon_desc <> '' AND upper(weapon_desc) NOT LIKE 'UNKNOWN%')
           AS weapon_incidents,
       weapon_incidents / count(*) AS weapon_rate
FROM stored_view
GROUP BY CUBE (year, area_name, premis_desc)
HAVING count(*) > 0
