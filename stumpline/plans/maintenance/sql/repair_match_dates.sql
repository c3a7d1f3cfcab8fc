SELECT DISTINCT
    record_id, raw.id, match_day,
    year(match_day)::INTEGER AS season,
    CASE WHEN trim(method, ' ') = 'D/L' THEN 'rain' END AS rained,
    trim(substr(nullif(raw.date, ''), 7, 4), ' ') AS sliced_season,
    coalesce(strftime(match_day, '%Y') <> sliced_season, false) AS season_differs,
    coalesce(trim(method, ' ') = 'D/L' AND method <> 'D/L', false) AS rain_differs
FROM matches_raw raw JOIN match_records USING (record_id)
