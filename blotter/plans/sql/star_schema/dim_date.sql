SELECT row_number() OVER (ORDER BY occurred) AS date_key, occurred AS date_occ, year, month,
       day(occurred)::INT AS day, dayofweek(occurred)::INT AS day_of_week
FROM (SELECT DISTINCT occurred, year, month FROM raw_rows WHERE occurred IS NOT NULL)
