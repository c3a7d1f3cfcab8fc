-- All match records, with text trimmed and missing values as null.
WITH trimmed AS (
    SELECT
        id, record_id, sent_at,
        nullif(nullif(trim(substr(date, 7, 4), ' '), ''), 'NA') AS season,
        coalesce(method = 'D/L', false) AS rained,
        nullif(nullif(trim(COLUMNS([
            'date', 'venue', 'match_type', 'team1', 'team2', 'toss_winner', 'toss_decision',
            'winner', 'result', 'target_runs', 'target_overs'
        ]), ' '), ''), 'NA')
    FROM matches_raw
)
SELECT
    *,
    CASE WHEN regexp_full_match(date, '\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d')
        THEN try_strptime(date, ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE
    END AS match_day
FROM trimmed
