SELECT
    task_id,
    CASE WHEN NOT log_found THEN 'no_log' ELSE coalesce(
        nullif(regexp_extract(content, '(^|\n)[^ \n]+ ERROR ([A-Za-z]+):', 2), ''), 'no_error_line'
    ) END AS cause,
    count(*) AS failures,
    count(DISTINCT dag_id) AS workflows,
    min(execution_date) AS first_seen,
    max(execution_date) AS last_seen
FROM task_logs
WHERE state = 'failed'
GROUP BY ALL
