-- A valid feed id may be in filter id when all its bits are set; an unstored block answers false.
WITH kb AS (SELECT * FROM ({key_bits|key_params=add_keys})),
     fb AS (SELECT block, j, bit_or(v) AS v FROM ({filter_bytes}) WHERE name = 'id' GROUP BY ALL)
SELECT k_id::BIGINT AS ACT_ID, bool_and(coalesce((fb.v >> (kb.pos % 8)::INTEGER) & 1 = 1, false)) AS maybe_seen
FROM kb LEFT JOIN fb ON fb.block = kb.block AND fb.j = kb.pos // 8
GROUP BY k_id
