SELECT division, period, incidents FROM stored_periods
