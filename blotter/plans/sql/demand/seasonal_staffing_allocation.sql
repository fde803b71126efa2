WITH claims AS (
    SELECT *, sum(incidents) OVER (PARTITION BY month) AS total,
           1000 * incidents // total AS whole, 1000 * incidents % total AS remainder
    FROM division_seasons
)
SELECT division, month, incidents, 1000 * incidents / total AS quota,
       (whole + (row_number() OVER (PARTITION BY month ORDER BY remainder DESC, division)
                 <= 1000 - sum(whole) OVER (PARTITION BY month))::INT)::INT AS units
FROM claims
