-- The latest record of each player.
SELECT *
FROM player_records
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY record_id DESC) = 1
