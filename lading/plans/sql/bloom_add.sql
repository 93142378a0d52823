-- Filter id with every valid feed id added; only blocks with a set bit.
SELECT * FROM ({bytes_to_blocks|block_bytes=add_bytes}) WHERE hex(bits) <> repeat('00', 4096)
