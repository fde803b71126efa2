SELECT DISTINCT *
FROM raw_incidents
WHERE load_seq IN (SELECT min(load_seq) FROM raw_incidents GROUP BY dr_no)
