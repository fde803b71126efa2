SELECT division, sum(incidents)::BIGINT AS incidents, avg(incidents) AS mean_incidents,
       stddev_samp(incidents) AS volatility, volatility / mean_incidents AS volatility_index,
       (rank() OVER (ORDER BY round(volatility_index, 6) DESC NULLS LAST))::INT AS volatility_rank
FROM stored_periods
GROUP BY division
