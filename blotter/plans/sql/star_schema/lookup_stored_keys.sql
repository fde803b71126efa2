SELECT * FROM raw_rows_with_stored_keys
