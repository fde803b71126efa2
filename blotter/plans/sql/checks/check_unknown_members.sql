SELECT key_name, key_value, count(k.is_unknown) AS unknown_rows
FROM stored_members m LEFT JOIN stored_keys k USING (key_name, key_value)
WHERE m.is_unknown
GROUP BY ALL
