WITH ranked AS (
    SELECT *, row_number() OVER busiest_first AS place,
           sum(n) OVER busiest_first - n AS busier,
           sum(n) OVER (PARTITION BY division) AS total
    FROM (SELECT division, lat, lon, count(*) AS n
          FROM incidents WHERE located AND division IS NOT NULL GROUP BY ALL)
    WINDOW busiest_first AS (PARTITION BY division ORDER BY n DESC, lat, lon)
)
SELECT division, sum(n)::BIGINT AS incidents, count(*) AS addresses,
       count(*) FILTER (2 * busier < total) AS addresses_for_half,
       (count(*) + 1 - 2 * sum(place * n) / sum(n)) / count(*) AS gini
FROM ranked
GROUP BY division
