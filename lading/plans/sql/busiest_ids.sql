WITH v AS (SELECT * FROM ({parsed_feed_lines}) WHERE error IS NULL),
per_id AS (SELECT id, count(*)::BIGINT AS lines, count(DISTINCT file_name)::BIGINT AS files FROM v GROUP BY id)
SELECT (row_number() OVER (ORDER BY lines DESC, id))::INT AS rank, id::BIGINT AS ACT_ID, lines, files,
       lines / (SELECT count(*) FROM v) AS share
FROM per_id ORDER BY rank LIMIT 10
