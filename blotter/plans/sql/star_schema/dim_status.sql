WITH votes AS (
    SELECT status_code, status_desc, count(*) AS n
    FROM raw_rows WHERE status IS NOT NULL GROUP BY ALL
    UNION ALL VALUES ('UNK', 'UNKNOWN / NOT PROVIDED', 0)
)
SELECT row_number() OVER (ORDER BY max(n) = 0, status_code) AS status_key, status_code AS status,
       first(status_desc ORDER BY n DESC, status_desc NULLS LAST) AS status_desc
FROM votes
GROUP BY status_code
