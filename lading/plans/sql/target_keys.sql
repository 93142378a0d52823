SELECT DISTINCT ACT_ID AS k_id, 293 AS nb, 7 AS nh FROM activities_current
