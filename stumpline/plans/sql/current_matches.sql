-- The latest record of each match.
SELECT id AS match_id, * EXCLUDE (id)
FROM match_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1
