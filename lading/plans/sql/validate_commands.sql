SELECT msg_partition, msg_offset, CASE WHEN error IS NULL THEN timestamp END AS timestamp,
       CASE WHEN error IS NULL THEN filename END AS filename, error
FROM ({checked_commands})
