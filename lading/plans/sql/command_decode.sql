SELECT msg_partition, msg_offset, timestamp, filename, decoded FROM ({checked_commands})
