-- Every distinct data line of feed_lines (line 1 of each file dropped),
-- split by position and parsed; error_256 adds the 256-byte limit.
SELECT file_name, line_no, line, landed_at, a, t,
       CASE WHEN error IS NULL THEN pid END AS id,
       CASE WHEN error IS NULL THEN lower(replace(a[2], chr(304), 'i' || chr(775))) END AS name,
       CASE WHEN error IS NULL THEN strftime(t, '%Y-%m-%dT%H:%M:%S.000Z') END AS time_of_start,
       CASE WHEN error IS NULL THEN a[4] END AS obs,
       error,
       CASE WHEN strlen(line) > 256 THEN 'line_too_long' ELSE error END AS error_256
FROM (
    SELECT *, CASE WHEN len(a) < 4 THEN 'too_few_fields'
                   WHEN pid IS NULL THEN 'bad_id'
                   WHEN t IS NULL THEN 'bad_timestamp' END AS error
    FROM (
        SELECT *, CASE WHEN tp.mo <> ''
                        AND try_cast(tp.h AS INT) < 24 AND try_cast(tp.mi AS INT) < 60
                        AND try_cast(tp.s AS INT) < 60
                   THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d',
                            CASE WHEN length(tp.y) = 2 THEN 2000 + try_cast(tp.y AS INT)
                                 ELSE try_cast(tp.y AS INT) END,
                            try_cast(tp.mo AS INT), try_cast(tp.d AS INT), try_cast(tp.h AS INT),
                            try_cast(tp.mi AS INT), try_cast(tp.s AS INT)) AS TIMESTAMP) END AS t
        FROM (
            SELECT *, CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN try_cast(a[1] AS INTEGER) END AS pid,
                   regexp_extract(a[3], '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                                  ['mo', 'd', 'y', 'h', 'mi', 's']) AS tp
            FROM (
                SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS a
                FROM ({data_lines})
            )
        )
    )
)
