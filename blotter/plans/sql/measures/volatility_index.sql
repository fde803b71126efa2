SELECT division, avg(incidents) AS mean_incidents, stddev_samp(incidents) AS volatility,
       volatility / mean_incidents AS volatility_index
FROM stored_periods
GROUP BY division
