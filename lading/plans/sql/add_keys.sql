-- The valid feed ids with the parameters of the stored filter id.
SELECT k_id, p.num_blocks AS nb, p.num_hashes AS nh FROM ({valid_feed_ids})
CROSS JOIN (SELECT DISTINCT num_blocks, num_hashes FROM seen_filters WHERE name = 'id') p
