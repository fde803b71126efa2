SELECT division, date_trunc('week', entered_at)::DATE - days_back AS window_start,
       count(*) AS incidents, sum(flag_by_code)::BIGINT AS weapon_incidents,
       avg(flag_by_code) AS weapon_rate
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM feed_incidents)
WHERE division IS NOT NULL AND entered_at IS NOT NULL
GROUP BY 1, 2
