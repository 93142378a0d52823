SELECT msg_partition, msg_offset, filename, msg_ts FROM ({valid_commands})
WHERE filename IN (SELECT filename FROM ({resolve_files}) WHERE status = 'missing_file')
