WITH cells AS (
    SELECT *, incidents > avg(incidents) OVER (PARTITION BY year) AS is_hot
    FROM (SELECT floor(256 * lat)::INT AS cell_y, floor(256 * lon)::INT AS cell_x, year,
                 count(*) AS incidents
          FROM incidents
          WHERE located AND flag_by_code = 1 AND year IS NOT NULL
          GROUP BY ALL)
)
SELECT c.year, count(*) AS cells, sum(c.incidents)::BIGINT AS weapon_incidents,
       (SELECT count(*) FROM cells h WHERE h.is_hot AND h.year = c.year - 1) AS hot_cells,
       count(*) FILTER (b.is_hot AND c.is_hot) AS still_hot,
       coalesce(sum(c.incidents) FILTER (b.is_hot), 0) / sum(c.incidents) AS hit_rate
FROM cells c
LEFT JOIN cells b ON (b.cell_y, b.cell_x, b.year) = (c.cell_y, c.cell_x, c.year - 1)
WHERE c.year - 1 IN (SELECT year FROM cells)
GROUP BY c.year
