SELECT *, avg(incidents) OVER (PARTITION BY division) - incidents AS capacity_gap
FROM stored_periods
