SELECT division, count(*)::INT AS months, stddev_samp(incidents) AS volatility
FROM stored_periods
GROUP BY division
