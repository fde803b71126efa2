SELECT age_group_label, vict_sex, vict_descent, count(*) AS incidents,
       count(*) / sum(count(*)) OVER () AS share
FROM incidents JOIN age_bands USING (age_group_key)
GROUP BY age_group_label, vict_sex, vict_descent
