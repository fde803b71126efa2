WITH series AS (
    SELECT division, year, month, count(dr_no) AS incidents,
           avg(count(dr_no)) OVER (PARTITION BY division, year) AS year_mean
    FROM covered_calendar LEFT JOIN dated_incidents USING (division, year, month)
    GROUP BY division, year, month
),
variances AS (
    SELECT division, sum(incidents)::BIGINT AS covered, nullif(var_pop(incidents), 0) AS total,
           var_pop(year_mean) AS trend, var_pop(month_mean) AS season,
           avg(incidents) / count(*)
           * greatest(count(*) - count(DISTINCT year) - count(DISTINCT month) + 1, 0) AS chance
    FROM (SELECT *, avg(incidents - year_mean) OVER (PARTITION BY division, month) AS month_mean
          FROM series)
    GROUP BY division
)
SELECT division, incidents, incidents - covered AS stray_incidents,
       trend / total AS trend_share, season / total AS season_share,
       least(total - trend - season, chance) / total AS chance_share,
       1 - trend_share - season_share - chance_share AS unexplained_share
FROM variances
JOIN (SELECT division, count(*) AS incidents FROM dated_incidents GROUP BY ALL) USING (division)
