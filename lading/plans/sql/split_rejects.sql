SELECT file_name, line_no, line, error_256 AS error FROM ({parsed_feed_lines}) WHERE error_256 IS NOT NULL
