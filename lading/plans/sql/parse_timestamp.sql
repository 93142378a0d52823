SELECT DISTINCT a[3] AS time_text, t AS local_time FROM ({parsed_feed_lines}) WHERE len(a) >= 3
