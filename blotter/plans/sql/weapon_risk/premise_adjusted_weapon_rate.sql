SELECT division, count(*) AS incidents, sum(flag_by_code)::BIGINT AS weapon_incidents,
       sum(city_rate) AS expected_incidents,
       sum(flag_by_code) / nullif(sum(city_rate), 0) AS risk_ratio
FROM (SELECT *, avg(flag_by_code) OVER (PARTITION BY premise_code) AS city_rate
      FROM incidents WHERE division IS NOT NULL)
GROUP BY division
