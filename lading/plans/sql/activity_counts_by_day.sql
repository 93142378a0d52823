SELECT CAST(substr(START_TIME, 1, 10) AS DATE) AS day, count(*)::BIGINT AS activities
FROM ({import_feed_lines}) GROUP BY 1
