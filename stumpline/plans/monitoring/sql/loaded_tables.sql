SELECT dag_id, run_id, task_id, table_name, report_order
FROM task_runs JOIN task_tables USING (task_id)
WHERE state = 'success'
