SELECT id::BIGINT AS ACT_ID, name AS USER_NAME, time_of_start AS START_TIME, file_name, line_no
FROM ({parsed_feed_lines}) WHERE error_256 IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) = 1
