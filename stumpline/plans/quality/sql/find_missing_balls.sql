WITH seen AS (
    SELECT match_id, inning, "over", list(DISTINCT ball) AS balls
    FROM deliveries_raw
    WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" BETWEEN 0 AND 19 AND ball >= 1
    GROUP BY ALL
),
expected AS (
    SELECT match_id, inning, unnest(generate_series(0, max("over")))::INTEGER AS "over"
    FROM seen
    GROUP BY match_id, inning
)
SELECT
    match_id, inning, "over",
    coalesce(len(balls), 0)::INTEGER AS balls_seen,
    (list_max(balls) - len(balls))::INTEGER AS balls_missing,
    coalesce(
        list_min([n FOR n IN generate_series(1, len(balls)) IF NOT list_contains(balls, n)]), 1
    )::INTEGER AS first_missing
FROM expected LEFT JOIN seen USING (match_id, inning, "over")
WHERE balls IS NULL OR balls_missing > 0
