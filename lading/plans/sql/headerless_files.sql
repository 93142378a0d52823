SELECT file_name, line, id FROM ({parsed_feed_lines|data_lines=first_lines}) WHERE error_256 IS NULL
