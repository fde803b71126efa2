SELECT premise, count(*) AS divisions, min(rate) AS min_rate, max(rate) AS max_rate,
       max(rate) - min(rate) AS spread
FROM (SELECT premise, division, avg(flag_by_desc) AS rate FROM high_volume_incidents GROUP BY ALL)
GROUP BY premise
