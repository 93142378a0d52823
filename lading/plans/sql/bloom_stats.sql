WITH blk AS (SELECT name, block, any_value(num_blocks) AS num_blocks, any_value(num_hashes) AS num_hashes,
                    sum(bit_count(v)) AS x
             FROM (SELECT name, block, j, any_value(num_blocks) AS num_blocks, any_value(num_hashes) AS num_hashes,
                          bit_or(v) AS v FROM ({filter_bytes}) GROUP BY name, block, j)
             GROUP BY name, block)
SELECT name, any_value(num_blocks)::INTEGER AS num_blocks, any_value(num_hashes)::INTEGER AS num_hashes,
       count(*)::BIGINT AS stored_blocks, sum(x)::BIGINT AS bits_set,
       sum(x) / (any_value(num_blocks) * 32768.0) AS fill,
       sum(pow(x / 32768.0, num_hashes)) / any_value(num_blocks) AS expected_fp,
       CASE WHEN max(x) < 32768 THEN sum(-(32768.0 / num_hashes) * ln(1 - x / 32768.0)) END AS estimated_keys
FROM blk GROUP BY name
