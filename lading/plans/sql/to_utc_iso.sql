SELECT DISTINCT a[3] AS time_text, strftime(t, '%Y-%m-%dT%H:%M:%S.000Z') AS time_of_start
FROM ({parsed_feed_lines}) WHERE len(a) >= 3 AND t IS NOT NULL
