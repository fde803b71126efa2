SELECT * EXCLUDE (load_seq) FROM extract_reports
