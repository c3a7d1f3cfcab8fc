SELECT
    file_id, entity, run_id, loaded_at,
    (epoch_us(loaded_at) - epoch_us(landed_at)) // 1000000 AS wait_seconds
FROM landing_files
ASOF LEFT JOIN (
    SELECT table_name, loaded_at, min(run_id) AS run_id FROM load_audit GROUP BY ALL
) ON entity = table_name AND landed_at <= loaded_at
