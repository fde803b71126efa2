WITH own AS (
    SELECT *, incidents / avg(incidents) OVER (PARTITION BY division) AS normalized
    FROM division_seasons
),
city AS (SELECT month, count(*) / avg(count(*)) OVER () AS city_index FROM studied GROUP BY month),
spread AS (
    SELECT division, stddev_samp(normalized) AS volatility,
           volatility / avg(normalized) AS volatility_index,
           (rank() OVER (ORDER BY round(volatility_index, 6) DESC NULLS LAST))::INT
               AS volatility_rank
    FROM own
    GROUP BY division
)
SELECT own.*, city_index, normalized - city_index AS deviation, spread.* EXCLUDE (division)
FROM own JOIN city USING (month) JOIN spread USING (division)
