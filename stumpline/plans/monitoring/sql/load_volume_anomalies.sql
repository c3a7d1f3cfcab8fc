WITH compared AS (
    SELECT *, median(inserted_rows::DOUBLE) OVER recent AS baseline, count(*) OVER recent AS earlier
    FROM (SELECT DISTINCT * FROM load_audit WHERE inserted_rows IS NOT NULL)
    WINDOW recent AS (
        PARTITION BY table_name ORDER BY loaded_at, run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    table_name, loaded_at, run_id, inserted_rows, baseline,
    CASE
        WHEN inserted_rows < baseline / 2 THEN 'low'
        WHEN inserted_rows > baseline * 2 THEN 'high'
    END AS direction
FROM compared
WHERE earlier >= 5 AND direction IS NOT NULL
