WITH city AS (
    SELECT period, count(*) AS city_incidents, count(*) / avg(count(*)) OVER () AS city_index
    FROM studied
    GROUP BY period
)
SELECT division, period, incidents, avg(incidents) OVER own - incidents AS capacity_gap,
       incidents / avg(incidents) OVER own AS normalized, city_incidents, city_index,
       normalized - city_index AS deviation
FROM division_periods JOIN city USING (period)
WINDOW own AS (PARTITION BY division)
