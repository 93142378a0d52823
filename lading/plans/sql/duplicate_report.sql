SELECT id::BIGINT AS ACT_ID, count(*)::BIGINT AS lines, count(DISTINCT file_name)::BIGINT AS files,
       count(DISTINCT name)::BIGINT AS names, count(DISTINCT time_of_start)::BIGINT AS times,
       arg_min(file_name, (landed_at, file_name, line_no)) AS first_file,
       arg_min(line_no, (landed_at, file_name, line_no)) AS first_line_no,
       count(DISTINCT name) > 1 OR count(DISTINCT time_of_start) > 1 AS conflicting
FROM ({parsed_feed_lines}) WHERE error IS NULL GROUP BY id HAVING count(*) >= 2
