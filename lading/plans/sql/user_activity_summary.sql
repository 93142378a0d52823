-- all_activities holds the current activities and those that the archives add.
SELECT USER_NAME, count(*)::BIGINT AS activities, count(DISTINCT START_TIME[1:10])::BIGINT AS active_days,
       min(START_TIME) AS first_start, max(START_TIME) AS last_start
FROM all_activities GROUP BY USER_NAME
