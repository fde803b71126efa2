SELECT row_number() OVER (ORDER BY lat, lon) AS location_key, lat, lon
FROM (SELECT DISTINCT lat, lon FROM raw_rows WHERE located)
