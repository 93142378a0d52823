-- Ids new to the target that filters built from the target still report as seen.
WITH tb AS (SELECT DISTINCT nb, block, pos FROM ({key_bits|key_params=fp_target_keys})),
     pb AS (SELECT * FROM ({key_bits|key_params=fp_probe_keys})),
     per AS (SELECT pb.nb, pb.k_id, bool_and(tb.pos IS NOT NULL) AS seen
             FROM pb LEFT JOIN tb ON tb.nb = pb.nb AND tb.block = pb.block AND tb.pos = pb.pos
             GROUP BY pb.nb, pb.k_id)
SELECT nb::INTEGER AS num_blocks, count(*)::BIGINT AS probes,
       (count(*) FILTER (WHERE seen))::BIGINT AS false_positives,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE seen)) / count(*) END AS rate
FROM per GROUP BY nb
