SELECT premise, (row_number() OVER (ORDER BY avg(flag_by_desc) DESC, premise))::INT AS risk_rank,
       count(*) AS incidents, sum(flag_by_desc)::BIGINT AS weapon_incidents,
       avg(flag_by_desc) AS weapon_rate
FROM high_volume_incidents
GROUP BY premise
QUALIFY risk_rank <= 3
