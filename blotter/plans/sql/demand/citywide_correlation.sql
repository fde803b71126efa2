WITH calendar AS (
    SELECT *, unnest([202001 + 100 * (i // 12) + i % 12 FOR i IN range(72)]) AS period
    FROM (SELECT DISTINCT division FROM studied)
),
series AS (
    SELECT division, count(dr_no) AS own,
           sum(count(dr_no)) OVER (PARTITION BY period) - count(dr_no) AS rest
    FROM calendar LEFT JOIN studied USING (division, period)
    GROUP BY division, period
)
SELECT division, sum(own)::BIGINT AS incidents,
       if(count(DISTINCT own) > 1 AND count(DISTINCT rest) > 1, corr(own, rest), NULL)
           AS correlation,
       1 - correlation * correlation AS local_share
FROM series
GROUP BY division
