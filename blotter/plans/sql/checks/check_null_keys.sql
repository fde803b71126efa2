SELECT count(*) - count(COLUMNS('(.*)_key')) AS '\1_null' FROM prior_fact
