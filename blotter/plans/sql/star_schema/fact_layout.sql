SELECT key_name, key_value, count(*) AS facts, min(dr_no) AS first_dr_no, max(dr_no) AS last_dr_no
FROM stored_keys
GROUP BY ALL
