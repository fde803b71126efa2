SELECT load_seq, dr_no, crime_key, premis_key, weapon_key FROM raw_rows_with_stored_keys
