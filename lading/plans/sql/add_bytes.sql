SELECT name, num_blocks, num_hashes, block, j, v FROM ({filter_bytes}) WHERE name = 'id'
UNION ALL
SELECT 'id' AS name, * FROM ({key_bytes|key_params=add_keys})
