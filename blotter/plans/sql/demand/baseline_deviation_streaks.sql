-- Each index is a single division of whole numbers, so equal fractions give a deviation of 0.
WITH city AS (
    SELECT period, count(*) * count(*) OVER () / sum(count(*)) OVER () AS city_index
    FROM studied
    GROUP BY period
),
deviations AS (
    SELECT division, period,
           incidents * count(*) OVER own / sum(incidents) OVER own - city_index AS deviation
    FROM division_periods JOIN city USING (period)
    WINDOW own AS (PARTITION BY division)
),
streaks AS (
    SELECT *, if(deviation > 0, 'above', 'below') AS direction,
           period // 100 * 12 + period % 100
               - row_number() OVER (PARTITION BY division, deviation > 0 ORDER BY period) AS streak
    FROM deviations
    WHERE deviation <> 0
)
SELECT division, min(period) AS first_period, max(period) AS last_period, direction,
       count(*)::INT AS months, avg(deviation) AS mean_deviation
FROM streaks
GROUP BY division, direction, streak
HAVING count(*) >= 3
