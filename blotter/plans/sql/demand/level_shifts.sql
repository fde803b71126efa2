WITH steps AS (
    SELECT division, 100 * year + month AS first_period
    FROM covered_calendar
    QUALIFY n BETWEEN min(n) OVER () + 12 AND max(n) OVER () - 11
),
all_periods AS (SELECT division, period, count(*) AS incidents FROM dated_incidents GROUP BY ALL),
compared AS (
    SELECT division, first_period,
           coalesce(sum(incidents) FILTER (period >= first_period - 100 AND period < first_period),
                    0)::BIGINT AS year_before,
           coalesce(sum(incidents) FILTER (period >= first_period AND period < first_period + 100),
                    0)::BIGINT AS year_after
    FROM steps JOIN all_periods USING (division)
    GROUP BY ALL
)
SELECT *, coalesce((year_after - year_before) / sqrt(nullif(year_after + year_before, 0)), 0)
           AS z_score
FROM compared
QUALIFY row_number() OVER (
    PARTITION BY division ORDER BY round(abs(z_score), 6) DESC, first_period) = 1
