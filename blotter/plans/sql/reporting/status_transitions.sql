WITH starts AS (
    SELECT dr_no, entered_at, load_seq, status_code
    FROM feed_rows WHERE dr_no IS NOT NULL AND entered_at IS NOT NULL
    QUALIFY status_code IS DISTINCT FROM
            lag(status_code) OVER (PARTITION BY dr_no ORDER BY entered_at, load_seq)
),
steps AS (
    SELECT from_status, to_status, list_sort(list(days)) AS days
    FROM (SELECT status_code AS from_status, lead(status_code) OVER history AS to_status,
                 ((lead(entered_at) OVER history)::DATE - entered_at::DATE)::INT AS days
          FROM starts
          WINDOW history AS (PARTITION BY dr_no ORDER BY entered_at, load_seq))
    WHERE to_status IS NOT NULL
    GROUP BY ALL
)
SELECT from_status, to_status, len(days) AS changes,
       days[(50 * changes + 99) // 100] AS median_days,
       days[(90 * changes + 99) // 100] AS p90_days, days[(99 * changes + 99) // 100] AS p99_days,
       changes / sum(changes) OVER (PARTITION BY from_status) AS share
FROM steps
