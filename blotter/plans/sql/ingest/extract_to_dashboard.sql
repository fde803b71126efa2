WITH first_lines AS (
    FROM cleaned WHERE source = 'extract'
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY dr_no)
),
months AS (
    SELECT division, year, month, count(*) AS n, sum(flag_by_code) AS armed
    FROM first_lines
    WHERE division IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT division, year, sum(n)::BIGINT AS incidents, sum(armed) / sum(n) AS weapon_rate,
       stddev_samp(n) / avg(n) AS volatility_index
FROM months
GROUP BY ALL
