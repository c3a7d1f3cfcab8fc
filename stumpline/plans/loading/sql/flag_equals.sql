SELECT record_id, method, CASE WHEN method = 'D/L' THEN 'rain' END AS rained FROM matches_raw
