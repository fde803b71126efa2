WITH spread AS (
    SELECT division, period // 100 AS year, count(*)::INT AS months,
           stddev_samp(incidents) / avg(incidents) AS volatility_index
    FROM division_periods
    GROUP BY 1, 2
    HAVING count(*) >= 2
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY year ORDER BY round(volatility_index, 6) DESC))::INT
                  AS volatility_rank
    FROM spread
)
SELECT this.*, earlier.volatility_rank - this.volatility_rank AS rank_change
FROM ranked this
LEFT JOIN ranked earlier ON earlier.division = this.division AND earlier.year = this.year - 1
