WITH succeeded AS (
    SELECT DISTINCT run_id, table_name, true AS succeeded
    FROM task_runs JOIN task_tables USING (task_id)
    WHERE state = 'success'
),
audited AS (
    SELECT run_id, table_name, count(*) AS entries, sum(inserted_rows)::BIGINT AS audited_rows
    FROM (SELECT DISTINCT * FROM load_audit)
    GROUP BY run_id, table_name
)
SELECT
    run_id, table_name,
    CASE
        WHEN succeeded.succeeded IS NULL THEN 'audited_without_success'
        WHEN entries IS NULL THEN 'not_audited'
        WHEN entries > 1 THEN 'audited_again'
    END AS finding,
    coalesce(entries, 0) AS audit_entries, audited_rows
FROM succeeded FULL JOIN audited USING (run_id, table_name)
WHERE finding IS NOT NULL
