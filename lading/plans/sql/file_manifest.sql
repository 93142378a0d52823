SELECT regexp_extract(path, '[^/]*$') AS filename, epoch_ms(modified_at) AS timestamp, octet_length(content)::BIGINT AS length
FROM landed_files
