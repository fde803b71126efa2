SELECT division, stddev_samp(normalized) AS volatility,
       stddev_samp(normalized) / avg(normalized) AS volatility_index
FROM (SELECT *, incidents / avg(incidents) OVER (PARTITION BY division) AS normalized
      FROM stored_periods)
GROUP BY division
