-- Filter rows from byte values the included byte relation (name, num_blocks, num_hashes, block, j, v):
-- bytes of one block are OR-ed, missing bytes are zero, and the 4,096 bytes form bits.
SELECT b.name, b.num_blocks::INTEGER AS num_blocks, b.num_hashes::INTEGER AS num_hashes, b.block::BIGINT AS block,
       from_hex(string_agg(printf('%02x', coalesce(x.v, 0)), '' ORDER BY r.j)) AS bits
FROM (SELECT DISTINCT name, num_blocks, num_hashes, block FROM ({block_bytes})) b
CROSS JOIN range(4096) r(j)
LEFT JOIN (SELECT name AS xn, block AS xb, j AS xj, bit_or(v) AS v FROM ({block_bytes}) GROUP BY ALL) x
       ON x.xn = b.name AND x.xb = b.block AND x.xj = r.j
GROUP BY b.name, b.num_blocks, b.num_hashes, b.block
