SELECT age_group_key, age_group_label, age_min, age_max, count(dr_no) AS incidents,
       min(vict_age) AS youngest, max(vict_age) AS oldest
FROM age_bands LEFT JOIN incidents USING (age_group_key)
GROUP BY ALL
