SELECT load_seq, occurred AS date, year, month, day(occurred)::INT AS day,
       dayofweek(occurred)::INT AS day_of_week
FROM raw_rows
