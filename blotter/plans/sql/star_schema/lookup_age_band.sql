SELECT load_seq, dr_no, age_group_key FROM raw_rows
