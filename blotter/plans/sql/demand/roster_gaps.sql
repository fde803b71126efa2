WITH on_duty AS (
    SELECT area, period, arg_max(units, entry_id) AS units
    FROM staff_on_duty
    WHERE area IS NOT NULL AND period % 100 BETWEEN 1 AND 12 AND units >= 0
    GROUP BY ALL
)
SELECT *,
       incidents * sum(units) OVER month / nullif(sum(incidents) OVER month, 0) AS needed_units,
       units - needed_units AS staffing_gap
FROM (SELECT area, period, units, count(dr_no) AS incidents
      FROM on_duty LEFT JOIN incidents USING (area, period) GROUP BY ALL)
WINDOW month AS (PARTITION BY period)
