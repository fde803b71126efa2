WITH months AS (
    SELECT year, month, count(*) AS incidents FROM incidents WHERE year IS NOT NULL GROUP BY ALL
)
SELECT this.*, earlier.incidents AS year_before, this.incidents / earlier.incidents - 1 AS growth
FROM months this
LEFT JOIN months earlier ON earlier.month = this.month AND earlier.year = this.year - 1
