SELECT load_seq, dr_no, area_key FROM raw_rows_with_stored_keys
