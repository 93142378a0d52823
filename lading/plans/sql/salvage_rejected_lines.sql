-- Rejected lines with a valid id and time in at least three fields.
SELECT pid::BIGINT AS ACT_ID, lower(replace(a[2], chr(304), 'i' || chr(775))) AS USER_NAME,
       strftime(t, '%Y-%m-%dT%H:%M:%S.000Z') AS START_TIME, error_256 AS error
FROM (
    SELECT *, CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN try_cast(a[1] AS INTEGER) END AS pid
    FROM ({parsed_feed_lines}) WHERE error_256 IS NOT NULL AND len(a) >= 3 AND t IS NOT NULL
)
WHERE pid IS NOT NULL AND pid NOT IN (SELECT ACT_ID FROM activities_current)
  AND pid NOT IN (SELECT ACT_ID FROM ({import_feed_lines}))
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY landed_at, file_name, line_no) = 1
