SELECT
    match_id, inning, "over", ball,
    trim(COLUMNS(['batting_team', 'bowling_team', 'batter', 'non_striker', 'bowler']), ' '),
    batter_runs, extra_runs, total_runs, trim(extras_type, ' ') AS extras_type, is_wicket,
    trim(COLUMNS(['player_dismissed', 'dismissal_kind', 'fielder', 'commentary']), ' '),
    bowled_at, record_id, sent_at
FROM deliveries_raw
