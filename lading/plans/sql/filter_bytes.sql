-- Every stored filter block at byte level: byte j (0-based) has value v.
SELECT name, num_blocks, num_hashes, block, j, ('0x' || substr(hex(bits), 2 * j + 1, 2))::INTEGER AS v
FROM seen_filters, range(4096) r(j)
