-- Raw log lines the load drops.
SELECT file_name, line_no, line, CAST(len(string_split(line, ',')) AS INTEGER) AS field_count FROM bid_log_lines
WHERE NOT (len(string_split(line, ',')) >= 85 AND length(line) >= 85)
