SELECT error, count(*)::BIGINT AS messages, min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
FROM (SELECT error, msg_ts FROM ({checked_commands}) WHERE error IS NOT NULL
      UNION ALL
      SELECT 'missing_file', msg_ts FROM ({missing_file_report}))
GROUP BY error
