WITH p AS (SELECT * FROM ({parsed_feed_lines})),
loaded AS (SELECT file_name, count(*) AS n FROM ({dedup_first})
           WHERE ACT_ID NOT IN (SELECT ACT_ID FROM activities_current) GROUP BY file_name),
per_file AS (SELECT file_name, count(*) AS lines_read, count(*) FILTER (WHERE error_256 IS NOT NULL) AS rejected,
                    count(*) FILTER (WHERE error_256 IS NULL) AS valid FROM p GROUP BY file_name),
reps AS (SELECT file_name, count(*) - count(DISTINCT line_no) AS repeats FROM feed_lines GROUP BY file_name)
SELECT r.file_name, coalesce(lines_read, 0)::BIGINT AS lines_read, coalesce(n, 0)::BIGINT AS loaded,
       (coalesce(valid, 0) - coalesce(n, 0))::BIGINT AS duplicates, coalesce(rejected, 0)::BIGINT AS rejected,
       repeats::BIGINT AS repeats
FROM reps r LEFT JOIN per_file USING (file_name) LEFT JOIN loaded USING (file_name)
