WITH ordered AS (
    SELECT
        *,
        count(*) FILTER (state = 'success') OVER in_order AS successes,
        row_number() OVER in_order AS place,
        lead(execution_date) OVER in_order AS next_date
    FROM task_runs JOIN task_tables USING (task_id)
    WHERE state IN ('success', 'failed')
    WINDOW in_order AS (PARTITION BY dag_id, task_id ORDER BY execution_date, run_id)
)
SELECT
    dag_id, task_id,
    first(run_id ORDER BY place) AS first_run_id,
    min(execution_date) AS began_at,
    count(*) AS failed_runs,
    last(next_date ORDER BY place) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS outage_seconds
FROM ordered
WHERE state = 'failed'
GROUP BY dag_id, task_id, successes
