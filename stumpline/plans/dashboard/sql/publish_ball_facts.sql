WITH named AS (
    SELECT * FROM player_records
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY record_id DESC) = 1
)
SELECT
    match_id, inning, "over", ball, batting_team, batter, bowler, total_runs, season, venue, winner,
    batting.player_id AS batter_id, batting.batting_hand,
    bowling.player_id AS bowler_id, bowling.bowling_style
FROM current_balls
LEFT JOIN current_matches USING (match_id)
LEFT JOIN named batting ON batting.name = batter
LEFT JOIN named bowling ON bowling.name = bowler
