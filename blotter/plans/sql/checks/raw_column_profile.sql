WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (load_seq))::VARCHAR FROM raw_incidents)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(name) AS row_count, count(name) - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_rows,
       if(column_type = 'VARCHAR', max(length(cell))::INT, NULL) AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (load_seq) FROM raw_incidents)
LEFT JOIN cells ON name = column_name
GROUP BY column_name, column_type
