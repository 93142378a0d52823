SELECT id::BIGINT AS ACT_ID, name AS USER_NAME, time_of_start AS START_TIME
FROM ({parsed_feed_lines}) WHERE error IS NULL
