SELECT area, count(*) AS raw_rows,
       count(DISTINCT load_seq) FILTER (is_first) AS fact_rows,
       count(*) - count(DISTINCT load_seq) AS repeated_rows,
       count(DISTINCT load_seq) FILTER (NOT is_first) AS later_versions,
       count(*) = fact_rows AS counts_match
FROM (SELECT *, load_seq = min(load_seq) OVER (PARTITION BY dr_no) AS is_first FROM raw_incidents)
GROUP BY area
