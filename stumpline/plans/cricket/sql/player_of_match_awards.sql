WITH winners AS (
    SELECT
        player_id::BIGINT AS player_id, count(*) AS awards,
        count(*) FILTER (match_type = 'Final') AS final_awards
    FROM current_matches
    JOIN (SELECT DISTINCT record_id, player_id FROM served_matches) USING (record_id)
    WHERE player_id IS NOT NULL
    GROUP BY player_id
)
SELECT player_id, name, team, awards, final_awards, rank() OVER (ORDER BY awards DESC) AS position
FROM winners LEFT JOIN current_players USING (player_id)
