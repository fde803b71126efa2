SELECT *, incidents / sum(incidents) OVER (PARTITION BY division) AS share
FROM (
    SELECT division, dayofweek(occurred)::INT AS day_of_week,
           if(time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60, time_occ // 100, NULL) AS hour,
           count(*) AS incidents
    FROM incidents
    WHERE division IS NOT NULL AND occurred IS NOT NULL
    GROUP BY ALL
)
