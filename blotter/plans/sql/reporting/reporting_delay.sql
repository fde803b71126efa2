WITH delays AS (
    SELECT division, list_sort(list((entered_at::DATE - occurred)::INT)) AS days
    FROM feed_incidents
    ANTI JOIN raw_incidents USING (dr_no)
    ANTI JOIN prior_fact USING (dr_no)
    WHERE entered_at IS NOT NULL AND occurred IS NOT NULL
    GROUP BY division
)
SELECT division, len(days) AS reports, days[(50 * reports + 99) // 100] AS median_days,
       days[(90 * reports + 99) // 100] AS p90_days, days[(99 * reports + 99) // 100] AS p99_days
FROM delays
