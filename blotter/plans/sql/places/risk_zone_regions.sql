WITH RECURSIVE hot AS (
    SELECT floor(256 * lat)::INT AS cell_y, floor(256 * lon)::INT AS cell_x,
           count(*) AS weapon_incidents
    FROM incidents
    WHERE located AND flag_by_code = 1
    GROUP BY 1, 2
    QUALIFY count(*) > avg(count(*)) OVER ()
),
touching AS (
    SELECT a.cell_y, a.cell_x, b.cell_y AS next_y, b.cell_x AS next_x
    FROM hot a
    JOIN hot b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
              AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
),
reached(zone_y, zone_x, cell_y, cell_x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM hot
    UNION
    SELECT zone_y, zone_x, next_y, next_x FROM reached JOIN touching USING (cell_y, cell_x)
),
least_reached AS (
    FROM reached QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY zone_y, zone_x) = 1
)
SELECT *, count(*) OVER whole AS zone_cells,
       (sum(weapon_incidents) OVER whole)::BIGINT AS zone_incidents
FROM hot JOIN least_reached USING (cell_y, cell_x)
WINDOW whole AS (PARTITION BY zone_y, zone_x)
