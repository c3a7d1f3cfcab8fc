WITH cells AS (
    SELECT 'matches_raw' AS table_name, *
    FROM (
        SELECT [id] AS subject, sent_at, COLUMNS(* EXCLUDE (id, record_id, sent_at))::VARCHAR
        FROM matches_raw
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (subject, sent_at))))
    UNION ALL BY NAME
    SELECT 'deliveries_raw' AS table_name, *
    FROM (
        SELECT
            [match_id, inning, "over", ball] AS subject, sent_at,
            COLUMNS(* EXCLUDE (match_id, inning, "over", ball, record_id, sent_at))::VARCHAR
        FROM deliveries_raw
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (subject, sent_at))))
    UNION ALL BY NAME
    SELECT 'players_raw' AS table_name, *
    FROM (
        SELECT
            [player_id] AS subject, sent_at,
            COLUMNS(* EXCLUDE (player_id, record_id, sent_at))::VARCHAR
        FROM players_raw
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (subject, sent_at))))
),
corrected AS (
    SELECT table_name, column_name, (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6 AS gap
    FROM cells
    WHERE list_count(subject) = len(subject)
    GROUP BY table_name, column_name, subject
    HAVING count(DISTINCT coalesce(nullif(trim(cell, ' '), 'NA'), '')) > 1
)
SELECT table_name, column_name, count(*) AS corrections, max(gap) AS longest_seconds
FROM corrected
GROUP BY ALL
