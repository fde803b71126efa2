WITH calendar AS (
    SELECT *, unnest([202001 + 100 * (i // 12) + i % 12 FOR i IN range(72)]) AS period
    FROM (SELECT DISTINCT division, rpt_dist_no FROM studied)
),
series AS (
    SELECT division, rpt_dist_no, period, count(dr_no) AS n
    FROM calendar LEFT JOIN studied USING (division, rpt_dist_no, period)
    GROUP BY ALL
)
SELECT division, rpt_dist_no, sum(n)::BIGINT AS incidents,
       (count(*) FILTER (n = 0))::INT AS empty_months, stddev_samp(n) AS volatility,
       stddev_samp(n) / avg(n) AS volatility_index,
       (rank() OVER (PARTITION BY division ORDER BY round(volatility_index, 6) DESC))::INT
           AS rank_in_division
FROM series
GROUP BY division, rpt_dist_no
