-- The ball records as their load stores them.
SELECT
    match_id, inning, "over", ball,
    trim(nullif(
        COLUMNS(['batting_team', 'bowling_team', 'batter', 'non_striker', 'bowler']), ''
    ), ' '),
    batter_runs, extra_runs, total_runs,
    trim(nullif(extras_type, ''), ' ') AS extras_type,
    is_wicket,
    trim(nullif(COLUMNS(['player_dismissed', 'dismissal_kind', 'fielder', 'commentary']), ''), ' '),
    bowled_at, record_id, sent_at,
    (sum(total_runs) OVER (PARTITION BY match_id, inning, "over"))::BIGINT AS runs_per_over
FROM deliveries_raw
