SELECT stored_key, expected_key, count(*) AS facts,
       stored_key IS NOT DISTINCT FROM expected_key AS correct
FROM (SELECT f.age_group_key AS stored_key, coalesce(b.age_group_key, 8) AS expected_key
      FROM prior_fact f LEFT JOIN age_bands b ON vict_age BETWEEN age_min AND age_max)
GROUP BY stored_key, expected_key
