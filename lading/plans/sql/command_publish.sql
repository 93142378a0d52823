SELECT msg_key, json_object('timestamp', timestamp, 'filename', filename)::VARCHAR AS msg_value
FROM ({valid_commands})
