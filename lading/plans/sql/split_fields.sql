SELECT file_name, line_no, a AS fields FROM ({parsed_feed_lines})
