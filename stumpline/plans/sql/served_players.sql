-- The player records as their load stores them.
SELECT
    player_id,
    trim(nullif(
        COLUMNS(['name', 'team', 'role', 'batting_hand', 'bowling_style', 'country', 'born']), ''
    ), ' '),
    CASE WHEN regexp_full_match(
        average, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*'
    ) THEN TRY_CAST(
        regexp_extract(average, '[+-]') || '0' || regexp_extract(average, '^[^0-9.]*([0-9]*)', 1)
        AS INTEGER
    ) END AS average,
    strike_rate,
    trim(nullif(profile, ''), ' ') AS profile,
    record_id, sent_at
FROM players_raw
