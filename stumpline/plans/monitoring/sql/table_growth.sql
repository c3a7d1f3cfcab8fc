SELECT
    table_name, loaded_at, run_id, inserted_rows,
    row_number() OVER in_order AS load_no,
    (sum(coalesce(inserted_rows, 0)) OVER in_order)::BIGINT AS total_rows
FROM (SELECT DISTINCT * FROM load_audit)
WINDOW in_order AS (PARTITION BY table_name ORDER BY loaded_at, run_id)
