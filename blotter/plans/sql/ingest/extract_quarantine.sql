SELECT line_id, file_name, line_no, line, reason,
       CASE WHEN reason = 'bad_number' THEN first_bad END AS bad_column
FROM checked_lines
WHERE reason IS NOT NULL
