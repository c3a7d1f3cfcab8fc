WITH totals AS (
    SELECT 'matches' AS table_name, count(*) AS total FROM matches_raw
    UNION ALL SELECT 'deliveries', count(*) FROM deliveries_raw
    UNION ALL SELECT 'players', count(*) FROM players_raw
),
recorded AS (
    SELECT * FROM load_audit
    QUALIFY row_number() OVER (PARTITION BY run_id, table_name ORDER BY loaded_at DESC) = 1
),
entries AS (
    SELECT *, total IS NULL OR (loaded_at IS NOT NULL AND inserted_rows IS NULL) AS broken
    FROM task_runs
    JOIN task_tables USING (task_id)
    LEFT JOIN totals USING (table_name)
    LEFT JOIN recorded USING (run_id, table_name)
    WHERE state = 'success'
)
SELECT
    dag_id, run_id, task_id, report_order,
    upper(table_name[1]) || lower(table_name[2:]) AS label,
    CASE WHEN NOT broken THEN total END AS total_rows,
    CASE WHEN NOT broken THEN coalesce(inserted_rows::VARCHAR, 'N/A') END AS inserted_rows,
    CASE WHEN broken THEN 'Error fetching data' END AS error
FROM entries
