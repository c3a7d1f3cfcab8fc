WITH casts AS (
    SELECT
        'matches_raw' AS table_name,
        unnest(['player_id', 'result_margin', 'target_runs', 'target_overs']) AS column_name,
        unnest([raw.player_id, raw.result_margin, raw.target_runs, raw.target_overs]) AS text,
        unnest([new.player_id, new.result_margin, new.target_runs, new.target_overs]) AS number
    FROM matches_raw raw JOIN (SELECT DISTINCT * FROM served_matches) new USING (record_id)
    UNION ALL
    SELECT 'players_raw', 'average', raw.average, new.average
    FROM players_raw raw JOIN (SELECT DISTINCT * FROM served_players) new USING (record_id)
)
SELECT
    table_name, column_name,
    count(*) FILTER (trim(coalesce(text, ''), ' ') IN ('', 'NA')) AS missing,
    count(*) FILTER (number IS NULL) - missing AS lost,
    count(number) FILTER (regexp_matches(text, '\.\d*[1-9]')) AS truncated,
    count(number) - truncated AS kept
FROM casts
GROUP BY table_name, column_name
