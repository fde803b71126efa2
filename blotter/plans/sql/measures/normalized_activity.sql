SELECT *, incidents / avg(incidents) OVER (PARTITION BY division) AS normalized
FROM stored_periods
