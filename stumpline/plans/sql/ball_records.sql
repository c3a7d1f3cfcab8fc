-- All ball records, with text trimmed and missing values as null.
WITH trimmed AS (
    SELECT
        match_id, inning, "over", ball, batter_runs, extra_runs, total_runs, is_wicket,
        bowled_at, record_id, sent_at,
        nullif(nullif(trim(COLUMNS([
            'batting_team', 'bowling_team', 'batter', 'non_striker', 'bowler', 'extras_type',
            'player_dismissed', 'dismissal_kind', 'fielder'
        ]), ' '), ''), 'NA')
    FROM deliveries_raw
)
SELECT
    *,
    coalesce(batter_runs, 0) AS off_bat,
    coalesce(total_runs, 0) AS scored,
    coalesce(extras_type, '') NOT IN ('wides', 'noballs') AS legal,
    extras_type IS DISTINCT FROM 'wides' AS faced,
    dismissal_kind IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')
        AS bowlers_wicket
FROM trimmed
