-- The match records as their load stores them.
WITH cleaned AS (
    SELECT
        id, record_id, sent_at,
        trim(substr(nullif(date, ''), 7, 4), ' ') AS season,
        CASE WHEN method = 'D/L' THEN 'rain' END AS rained,
        trim(nullif(COLUMNS([
            'date', 'city', 'venue', 'match_type', 'team1', 'team2', 'toss_winner',
            'toss_decision', 'winner', 'result', 'method', 'notes'
        ]), ''), ' '),
        [
            CASE WHEN regexp_full_match(
                text, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*'
            ) THEN TRY_CAST(
                regexp_extract(text, '[+-]') || '0' || regexp_extract(text, '^[^0-9.]*([0-9]*)', 1)
                AS INTEGER
            ) END
            FOR text IN [result_margin, target_runs, target_overs, player_id]
        ] AS numbers
    FROM matches_raw
)
SELECT
    id, season, date, city, venue, match_type, team1, team2, toss_winner, toss_decision, winner,
    result, numbers[1] AS result_margin, numbers[2] AS target_runs, numbers[3] AS target_overs,
    method, numbers[4] AS player_id, notes, record_id, sent_at, rained
FROM cleaned
