SELECT entered_at::DATE AS entry_day, count(*) AS row_count,
       count(*) - count(DISTINCT load_seq) AS repeated_rows, count(*) - count(dr_no) AS no_dr_no,
       count(*) - count(occurred) AS no_date, count(*) - count(division) AS no_area,
       count(*) FILTER (age_group_key = 8) AS unknown_age
FROM feed_rows
GROUP BY 1
