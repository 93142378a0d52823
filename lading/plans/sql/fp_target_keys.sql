SELECT k.ACT_ID AS k_id, s.nb, 7 AS nh
FROM (SELECT DISTINCT ACT_ID FROM activities_current) k CROSS JOIN (VALUES (293), (1)) s(nb)
