SELECT kind, orphan, count(*) AS row_count, min(sent_at) AS first_sent_at
FROM (
    SELECT 'unknown_match' AS kind, match_id::VARCHAR AS orphan, sent_at
    FROM ball_records ANTI JOIN matches_raw ON id = match_id
    UNION ALL
    SELECT 'match_without_balls', id::VARCHAR, sent_at
    FROM matches_raw ANTI JOIN ball_records ON id = match_id
    UNION ALL
    SELECT 'unknown_batter', batter, sent_at
    FROM ball_records ANTI JOIN player_records ON name = batter
    UNION ALL
    SELECT 'unknown_bowler', bowler, sent_at
    FROM ball_records ANTI JOIN player_records ON name = bowler
)
WHERE orphan IS NOT NULL
GROUP BY kind, orphan
