SELECT k_id, s.nb, 7 AS nh
FROM (SELECT k_id FROM ({valid_feed_ids}) WHERE k_id NOT IN (SELECT ACT_ID FROM activities_current))
CROSS JOIN (VALUES (293), (1)) s(nb)
