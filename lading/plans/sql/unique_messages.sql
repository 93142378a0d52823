-- One row per (msg_partition, msg_offset); redeliveries are copies.
SELECT DISTINCT msg_partition, msg_offset, msg_key, msg_value, msg_ts FROM upload_events
