WITH changes AS (
    FROM feed_rows
    WHERE dr_no IS NOT NULL AND entered_at IS NOT NULL
    QUALIFY status_code IS DISTINCT FROM
            lag(status_code) OVER (PARTITION BY dr_no ORDER BY entered_at, load_seq)
)
SELECT dr_no, (row_number() OVER in_order)::INT AS version, status_code AS status,
       entered_at AS valid_from, lead(entered_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY dr_no ORDER BY entered_at, load_seq)
