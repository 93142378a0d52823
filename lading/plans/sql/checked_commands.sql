-- Distinct messages with their strictly typed command fields and first failing check.
SELECT msg_partition, msg_offset, msg_key, msg_value, msg_ts,
       CASE WHEN decoded THEN (v ->> '$.timestamp')::BIGINT END AS timestamp,
       CASE WHEN decoded THEN v ->> '$.filename' END AS filename,
       decoded,
       CASE WHEN top IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN tt IS NULL OR ft IS NULL THEN 'missing_field'
            WHEN NOT (ts_ok AND ft = 'VARCHAR') THEN 'wrong_type'
            WHEN (v ->> '$.timestamp')::BIGINT <= 0 THEN 'bad_timestamp' END AS error
FROM (
    SELECT *, coalesce(top = 'OBJECT' AND ts_ok AND ft = 'VARCHAR', false) AS decoded
    FROM (
        SELECT *, coalesce(tt = 'BIGINT' OR (tt = 'UBIGINT' AND (v ->> '$.timestamp')::UBIGINT <= 9223372036854775807), false) AS ts_ok
        FROM (
            SELECT *, json_type(v) AS top, json_type(v, '$.timestamp') AS tt, json_type(v, '$.filename') AS ft
            FROM (
                SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS v
                FROM (SELECT msg_partition, msg_offset, any_value(msg_key) AS msg_key, any_value(msg_value) AS msg_value,
                             any_value(msg_ts) AS msg_ts
                      FROM upload_events GROUP BY msg_partition, msg_offset)
            )
        )
    )
)
