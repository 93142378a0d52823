WITH valid AS (SELECT id::BIGINT AS id, name, time_of_start, file_name, line_no, landed_at
               FROM ({parsed_feed_lines}) WHERE error_256 IS NULL),
first AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) = 1)
SELECT v.file_name, v.line_no, v.id AS ACT_ID, CASE WHEN c.ACT_ID IS NULL THEN f.file_name END AS held_file,
       CASE WHEN c.ACT_ID IS NULL THEN f.line_no END AS held_line_no,
       v.name IS NOT DISTINCT FROM CASE WHEN c.ACT_ID IS NULL THEN f.name ELSE c.USER_NAME END AS same_name,
       v.time_of_start IS NOT DISTINCT FROM CASE WHEN c.ACT_ID IS NULL THEN f.time_of_start ELSE c.START_TIME END AS same_start
FROM valid v JOIN first f ON f.id = v.id LEFT JOIN activities_current c ON c.ACT_ID = v.id
WHERE c.ACT_ID IS NOT NULL OR (v.file_name, v.line_no) <> (f.file_name, f.line_no)
