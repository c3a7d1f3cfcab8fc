WITH grouped AS (
    SELECT
        task_id,
        date_trunc('month', make_timestamp(epoch_us(execution_date)))::DATE AS month,
        count(*) AS tasks,
        count(*) FILTER (state = 'success') AS succeeded,
        count(*) FILTER (state = 'failed') AS failed,
        count(*) FILTER (try_number > 1) AS retried,
        list_sort(
            list((epoch_us(end_date) - epoch_us(start_date)) / 1e6)
            FILTER (state = 'success' AND end_date >= start_date)
        ) AS durations
    FROM task_runs
    GROUP BY ALL
)
SELECT
    * EXCLUDE (durations),
    succeeded / nullif(succeeded + failed, 0) AS success_rate,
    durations[(len(durations) * 50 + 99) // 100] AS p50_seconds,
    durations[(len(durations) * 95 + 99) // 100] AS p95_seconds
FROM grouped
