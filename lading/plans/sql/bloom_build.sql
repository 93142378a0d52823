-- The target's ids in a filter named built, of 293 blocks and 7 hashes.
SELECT * FROM ({bytes_to_blocks|block_bytes=build_bytes})
