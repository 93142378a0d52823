SELECT file_name, line_no, any_value(line) AS line, any_value(landed_at) AS landed_at
FROM feed_lines WHERE line_no <> 1 GROUP BY file_name, line_no
