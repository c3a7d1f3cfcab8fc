SELECT dag_id, run_id, task_id, log_path FROM task_logs
