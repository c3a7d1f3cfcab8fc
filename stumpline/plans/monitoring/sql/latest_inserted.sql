SELECT table_name, run_id, inserted_rows, loaded_at
FROM load_audit
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY loaded_at DESC, run_id DESC) = 1
