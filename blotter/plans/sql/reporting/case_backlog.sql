WITH starts AS (
    SELECT dr_no, entered_at, load_seq, status_code,
           (100 * year(entered_at) + month(entered_at))::INT AS first_period
    FROM feed_rows WHERE dr_no IS NOT NULL AND entered_at IS NOT NULL
    QUALIFY status_code IS DISTINCT FROM
            lag(status_code) OVER (PARTITION BY dr_no ORDER BY entered_at, load_seq)
),
stays AS (
    SELECT status_code AS status, first_period,
           lead(first_period) OVER (PARTITION BY dr_no ORDER BY entered_at, load_seq) AS last_period
    FROM starts
),
months AS (
    SELECT status,
           unnest(range(min(first_period), (SELECT max(first_period) + 1 FROM stays)))::INT AS period
    FROM stays GROUP BY status
)
SELECT status, period,
       count(*) FILTER (first_period = period) AS entered,
       count(*) FILTER (last_period = period) AS departed,
       count(*) FILTER (first_period <= period AND (last_period > period OR last_period IS NULL))
           AS cases
FROM months JOIN stays USING (status)
WHERE period % 100 BETWEEN 1 AND 12
GROUP BY ALL
