SELECT error, count(*)::BIGINT AS lines, count(DISTINCT file_name)::BIGINT AS files
FROM ({split_rejects}) GROUP BY error
