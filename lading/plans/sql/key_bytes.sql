-- Byte values set by the keys of the included key relation: (num_blocks, num_hashes, block, j, v).
SELECT nb AS num_blocks, nh AS num_hashes, block, pos // 8 AS j,
       bit_or((1::INTEGER) << (pos % 8)::INTEGER) AS v
FROM ({key_bits}) GROUP BY ALL
