SELECT name AS key_name, count(key_name) AS fact_rows,
       count(key_name) - count(key_value) AS null_rows,
       count(key_value) - count(is_unknown) AS orphan_rows,
       count(*) FILTER (is_unknown) AS unknown_rows,
       null_rows = 0 AND orphan_rows = 0 AS passed
FROM unnest(['date_key', 'area_key', 'crime_key', 'premis_key', 'weapon_key', 'status_key',
             'age_group_key']) AS expected(name)
LEFT JOIN stored_keys ON key_name = name
GROUP BY name
