-- All player records, with text trimmed and missing values as null.
SELECT
    player_id, record_id, sent_at,
    nullif(nullif(trim(
        COLUMNS(['name', 'team', 'role', 'batting_hand', 'bowling_style', 'born', 'average']), ' '
    ), ''), 'NA')
FROM players_raw
