SELECT load_seq, dr_no, status_key FROM raw_rows_with_stored_keys
