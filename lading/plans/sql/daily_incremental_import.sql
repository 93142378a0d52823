WITH p AS (SELECT *, DATE '1970-01-01' + CAST(epoch_us(landed_at) // 86400000000 AS INT) AS day
           FROM ({parsed_feed_lines})),
w AS (SELECT *, DATE '1970-01-01' + CAST(epoch_us(landed_at) // 86400000000 AS INT) AS day
      FROM p WHERE error_256 IS NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) = 1),
loaded AS (SELECT day, count(*) AS n FROM w WHERE id NOT IN (SELECT ACT_ID FROM activities_current) GROUP BY day),
days AS (SELECT DISTINCT DATE '1970-01-01' + CAST(epoch_us(landed_at) // 86400000000 AS INT) AS day
         FROM feed_lines),
per_day AS (SELECT day, count(*) FILTER (WHERE error_256 IS NOT NULL) AS rejected,
                   count(*) FILTER (WHERE error_256 IS NULL) AS valid FROM p GROUP BY day)
SELECT day, coalesce(n, 0)::BIGINT AS loaded, coalesce(rejected, 0)::BIGINT AS rejected,
       (coalesce(valid, 0) - coalesce(n, 0))::BIGINT AS duplicates
FROM days LEFT JOIN per_day USING (day) LEFT JOIN loaded USING (day)
