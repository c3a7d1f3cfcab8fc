WITH runs AS (
    SELECT
        dag_id, run_id, max(end_date) AS loads_ended,
        count(*) FILTER (state = 'success') > 0 AS any_success,
        count(*) FILTER (state = 'failed') > 0 AS any_failed
    FROM task_runs JOIN task_tables USING (task_id)
    GROUP BY dag_id, run_id
),
reports AS (
    SELECT *, 'generate_report_email' AS task_id, any_success AS due FROM runs
    UNION ALL SELECT *, 'send_success_email', any_success FROM runs
    UNION ALL SELECT *, 'send_failure_email', any_failed FROM runs
)
SELECT
    dag_id, run_id, task_id,
    CASE
        WHEN due AND state IS DISTINCT FROM 'success' THEN 'missed'
        WHEN NOT due AND state = 'success' THEN 'unexpected'
        WHEN due AND start_date < loads_ended THEN 'early'
    END AS finding,
    state
FROM reports LEFT JOIN task_runs USING (dag_id, run_id, task_id)
WHERE finding IS NOT NULL
