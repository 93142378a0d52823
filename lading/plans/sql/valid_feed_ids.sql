SELECT DISTINCT id AS k_id FROM ({parsed_feed_lines}) WHERE error IS NULL
