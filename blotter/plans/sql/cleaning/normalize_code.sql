SELECT status, count(*) AS raw_rows, trim(upper(status), ' ') AS code
FROM raw_incidents
GROUP BY status
