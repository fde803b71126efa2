WITH spread AS (
    SELECT division, avg(incidents) AS mean_incidents, stddev_samp(incidents) AS volatility,
           volatility / mean_incidents AS volatility_index,
           (rank() OVER (ORDER BY round(volatility_index, 6) DESC NULLS LAST))::INT
               AS volatility_rank
    FROM division_seasons
    GROUP BY division
)
SELECT *, mean_incidents - incidents AS capacity_gap,
       (sum(incidents) OVER (PARTITION BY month))::BIGINT AS city_incidents
FROM division_seasons JOIN spread USING (division)
