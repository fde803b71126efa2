SELECT date_occ, count(*) AS raw_rows, occurred AS date FROM raw_rows GROUP BY ALL
