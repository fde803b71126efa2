WITH cells AS (
    SELECT floor(256 * lat)::INT AS cell_y, floor(256 * lon)::INT AS cell_x,
           count(*) AS incidents, sum(flag_by_code)::BIGINT AS weapon_incidents,
           avg(flag_by_code) AS weapon_rate
    FROM incidents
    WHERE located
    GROUP BY ALL
)
SELECT own.*, sum(near.incidents)::BIGINT AS nearby_incidents,
       sum(near.weapon_incidents) / sum(near.incidents) AS nearby_rate
FROM cells own
JOIN cells near ON near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
               AND near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
GROUP BY ALL
