WITH openings AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM player_records WHERE player_id IS NOT NULL)
    WINDOW records AS (PARTITION BY player_id ORDER BY record_id)
    QUALIFY row_number() OVER records = 1
        OR team IS DISTINCT FROM lag(team) OVER records
        OR role IS DISTINCT FROM lag(role) OVER records
        OR average IS DISTINCT FROM lag(average) OVER records
)
SELECT
    player_id, (row_number() OVER versions)::INTEGER AS version, team, role, average,
    sent_at AS valid_from, lead(sent_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY player_id ORDER BY record_id)
