WITH daily AS (
    SELECT division, occurred, count(*) AS n
    FROM incidents
    WHERE division IS NOT NULL AND occurred IS NOT NULL
    GROUP BY ALL
),
history AS (
    SELECT today.division, today.occurred, today.n, coalesce(earlier.n, 0) AS past
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM daily) today
    LEFT JOIN daily earlier
        ON earlier.division = today.division AND earlier.occurred = today.occurred - back
)
SELECT division, occurred AS date_occ, n AS incidents, avg(past) AS baseline_mean,
       stddev_samp(past) AS baseline_stddev,
       (n - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM history
GROUP BY division, occurred, n
-- The margin keeps floating-point noise from lifting a day that lies exactly on its limit.
HAVING n >= 3 AND n > avg(past) + 3 * stddev_samp(past) + 1e-9
