SELECT file_name, line_no, id::BIGINT AS ACT_ID FROM ({parsed_feed_lines})
WHERE error IS NULL AND id NOT IN (SELECT ACT_ID FROM activities_current)
