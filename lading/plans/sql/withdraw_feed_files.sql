SELECT o.ACT_ID, o.USER_NAME AS OLD_USER_NAME, o.START_TIME AS OLD_START_TIME,
       n.name AS NEW_USER_NAME, n.time_of_start AS NEW_START_TIME
FROM ({dedup_first}) o LEFT JOIN (
    SELECT id, name, time_of_start FROM ({parsed_feed_lines})
    WHERE error_256 IS NULL AND file_name NOT IN (SELECT file_name FROM ({headerless_files}))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) = 1
) n ON n.id = o.ACT_ID
WHERE o.file_name IN (SELECT file_name FROM ({headerless_files}))
  AND o.ACT_ID NOT IN (SELECT ACT_ID FROM activities_current)
