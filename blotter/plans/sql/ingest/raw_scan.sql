SELECT * EXCLUDE (load_seq) FROM raw_incidents
