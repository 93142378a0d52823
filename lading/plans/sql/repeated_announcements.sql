SELECT filename, count(*)::BIGINT AS announcements, min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
FROM ({valid_commands}) GROUP BY filename HAVING count(*) >= 2
