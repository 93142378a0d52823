SELECT 'id' AS name, num_blocks, num_hashes, block, j, v FROM ({filter_bytes}) WHERE name IN ('id', 'id_replica_b')
