SELECT ACT_ID, USER_NAME, START_TIME FROM activities_current
UNION ALL
SELECT ACT_ID, USER_NAME, START_TIME FROM ({import_feed_lines})
