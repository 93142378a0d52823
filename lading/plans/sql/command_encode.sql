SELECT msg_partition, msg_offset, json_object('timestamp', timestamp, 'filename', filename)::VARCHAR AS command_json
FROM ({valid_commands})
