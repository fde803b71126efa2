WITH city AS (
    SELECT period, sum(incidents)::BIGINT AS city_incidents,
           sum(incidents) / avg(sum(incidents)) OVER () AS city_index
    FROM stored_periods
    GROUP BY period
)
SELECT division, period, incidents,
       incidents / avg(incidents) OVER (PARTITION BY division) AS normalized,
       city_incidents, city_index, normalized - city_index AS deviation
FROM stored_periods JOIN city USING (period)
