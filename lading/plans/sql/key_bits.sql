-- Bit positions set by each key k_id of the included key relation (columns k_id, nb, nh):
-- block = a mod nb, pos = (b + i * (c | 1)) mod 32768 for i < nh, where a, b, c
-- are hex digits 1-8, 9-16 and 17-24 of md5 of the key's decimal text.
SELECT k_id, nb, nh, block, (b + i * c) % 32768 AS pos FROM (
    SELECT k_id, nb, nh, ('0x' || substr(h, 1, 8))::BIGINT % nb AS block,
           ('0x' || substr(h, 9, 8))::BIGINT AS b,
           (('0x' || substr(h, 17, 8))::BIGINT) | 1 AS c,
           unnest(range(nh)) AS i
    FROM (SELECT k_id, nb, nh, md5(CAST(k_id AS VARCHAR)) AS h FROM ({key_params}))
)
