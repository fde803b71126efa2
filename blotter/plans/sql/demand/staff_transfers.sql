-- Month 0 stands for the whole year. Every unit that moves is numbered on both sides.
WITH claims AS (
    SELECT *, sum(incidents) OVER (PARTITION BY month) AS demand
    FROM (SELECT division, coalesce(month, 0) AS month, count(*) AS incidents
          FROM dated_incidents GROUP BY division, ROLLUP (month))
),
allocation AS (
    SELECT division, month,
           1000 * incidents // demand
           + (row_number() OVER (
                  PARTITION BY month ORDER BY 1000 * incidents % demand DESC, division)
              <= 1000 - sum(1000 * incidents // demand) OVER (PARTITION BY month))::INT AS units
    FROM claims
),
own_staff AS (
    SELECT division, units AS own,
           unnest((SELECT list(DISTINCT month) FROM dated_incidents)) AS month
    FROM allocation WHERE allocation.month = 0
),
moving_units AS (
    SELECT division, month, surplus > 0 AS is_lent,
           row_number() OVER (PARTITION BY month, surplus > 0
                              ORDER BY abs(surplus) DESC, division) AS unit
    FROM (SELECT division, month, (own - coalesce(units, 0))::BIGINT AS surplus,
                 unnest(range(abs(surplus)))
          FROM own_staff LEFT JOIN allocation USING (division, month))
)
SELECT month, lent.division AS from_division, taken.division AS to_division, count(*) AS units
FROM moving_units lent JOIN moving_units taken USING (month, unit)
WHERE lent.is_lent AND NOT taken.is_lent
GROUP BY ALL
