SELECT l.file_name, count(*) AS line_count, count(c.line_id) - count(reason) AS accepted,
       count(reason) AS rejected
FROM extract_lines l LEFT JOIN checked_lines c ON c.line_id = l.line_id
GROUP BY l.file_name
