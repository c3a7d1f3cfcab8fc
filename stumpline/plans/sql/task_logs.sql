-- Every task with the expected path of its log, and that log if it exists.
WITH located AS (
    SELECT
        *,
        '/logs/' || dag_id || '_' || task_id || '_' || replace(
            strftime(make_timestamp(epoch_us(execution_date)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''
        ) || '+00:00.log' AS log_path
    FROM task_runs
)
SELECT located.*, path IS NOT NULL AS log_found, content
FROM located LEFT JOIN log_files ON path = log_path
