WITH cells AS (
    SELECT 'matches_raw' AS table_name, column_name, text
    FROM matches_raw UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (id, record_id, sent_at)))
    )
    UNION ALL
    SELECT 'deliveries_raw', column_name, text
    FROM deliveries_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        batting_team, bowling_team, batter, non_striker, bowler, extras_type, player_dismissed,
        dismissal_kind, fielder, commentary
    ))
    UNION ALL
    SELECT 'players_raw', column_name, text
    FROM players_raw UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (player_id, strike_rate, record_id, sent_at)))
    )
)
SELECT
    table_name, column_name,
    count(*) AS total_rows,
    count(*) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(text, ' ') = 'NA') AS na_rows,
    count(*) FILTER (trim(text, ' ') <> text) AS padded_rows,
    count(*) FILTER (regexp_matches(trim(text, ' '), '^[\t\x{a0}]|[\t\x{a0}]$')) AS stray_rows,
    count(DISTINCT trim(text, ' ')) AS distinct_values,
    max(length(text))::INTEGER AS max_length
FROM cells
GROUP BY table_name, column_name
