-- Block-wise OR of filters id and id_replica_b, named id.
SELECT * FROM ({bytes_to_blocks|block_bytes=merge_bytes})
