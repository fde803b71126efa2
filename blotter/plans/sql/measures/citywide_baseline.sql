SELECT period, sum(incidents)::BIGINT AS city_incidents,
       sum(incidents) / avg(sum(incidents)) OVER () AS city_index
FROM stored_periods
GROUP BY period
