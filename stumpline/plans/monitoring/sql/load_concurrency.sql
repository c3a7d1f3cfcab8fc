WITH timed AS (
    SELECT table_name, start_date, end_date
    FROM task_runs JOIN task_tables USING (task_id)
    WHERE start_date < end_date
),
starts AS (
    SELECT
        table_name, date_trunc('month', start_date AT TIME ZONE 'UTC')::DATE AS month,
        (
            SELECT count(*)
            FROM timed AS other
            WHERE other.table_name = timed.table_name
                AND other.start_date <= timed.start_date AND timed.start_date < other.end_date
        ) AS running
    FROM timed
)
SELECT
    table_name, month, count(*) AS loads, count(*) FILTER (running > 1) AS overlapping_loads,
    max(running) AS peak_loads
FROM starts
GROUP BY ALL
