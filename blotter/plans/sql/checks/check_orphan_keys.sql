SELECT key_name, key_value, count(*) AS orphan_rows, min(dr_no) AS first_dr_no
FROM stored_keys
WHERE key_value IS NOT NULL AND is_unknown IS NULL
GROUP BY ALL
