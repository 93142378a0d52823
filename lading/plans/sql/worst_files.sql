WITH per_file AS (SELECT file_name, count(*)::BIGINT AS lines_read,
                         count(*) FILTER (WHERE error_256 IS NOT NULL)::BIGINT AS rejected
                  FROM ({parsed_feed_lines}) GROUP BY file_name)
SELECT (row_number() OVER (ORDER BY rejected DESC, file_name))::INT AS rank, file_name, lines_read, rejected,
       rejected / lines_read AS reject_rate
FROM per_file WHERE rejected > 0 ORDER BY rank LIMIT 20
