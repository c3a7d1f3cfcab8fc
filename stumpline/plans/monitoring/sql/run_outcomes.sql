SELECT
    dag_id, run_id,
    count(*) FILTER (state = 'success') > 0 AS any_success,
    count(*) FILTER (state = 'failed') > 0 AS any_failed
FROM task_runs JOIN task_tables USING (task_id)
GROUP BY dag_id, run_id
