SELECT file_name, line_no, line, landed_at FROM feed_lines WHERE line_no <> 1
