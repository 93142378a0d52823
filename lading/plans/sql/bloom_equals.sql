-- Pairs of filter names; equal when parameters match and non-zero blocks hold the same bits.
WITH p AS (SELECT DISTINCT name, num_blocks, num_hashes FROM seen_filters),
     nz AS (SELECT DISTINCT name, block, hex(bits) AS hx FROM seen_filters WHERE hex(bits) <> repeat('00', 4096)),
     pairs AS (SELECT a.name AS name_a, b.name AS name_b,
                      a.num_blocks = b.num_blocks AND a.num_hashes = b.num_hashes AS same
               FROM p a JOIN p b ON a.name < b.name),
     sides AS (SELECT pairs.name_a, pairs.name_b, nz.block, nz.hx, nz.name = pairs.name_a AS on_a
               FROM pairs JOIN nz ON nz.name IN (pairs.name_a, pairs.name_b)),
     diff AS (SELECT name_a, name_b FROM sides GROUP BY name_a, name_b, block, hx
              HAVING count(DISTINCT on_a) < 2)
SELECT name_a, name_b, same AND NOT EXISTS (SELECT 1 FROM diff d WHERE d.name_a = pairs.name_a AND d.name_b = pairs.name_b) AS equal
FROM pairs
