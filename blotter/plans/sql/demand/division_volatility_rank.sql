WITH spread AS (
    SELECT division, sum(incidents)::BIGINT AS incidents, avg(incidents) AS mean_incidents,
           stddev_samp(incidents) AS volatility, volatility / mean_incidents AS volatility_index
    FROM division_periods
    GROUP BY division
)
SELECT *,
       (rank() OVER (ORDER BY round(volatility_index, 6) DESC NULLS LAST))::INT AS volatility_rank,
       incidents > 45000 AS large,
       if(large, rank() OVER (
           PARTITION BY large ORDER BY round(volatility_index, 6) DESC NULLS LAST), NULL)::INT
           AS large_rank
FROM spread
