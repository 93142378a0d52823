SELECT file_name, line_no, id, name, time_of_start, obs, error FROM ({parsed_feed_lines})
