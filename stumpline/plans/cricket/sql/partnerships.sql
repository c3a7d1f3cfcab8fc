WITH numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (is_wicket = 1)
            OVER (innings ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wicket_no,
        sum(scored) OVER innings AS score,
        batter IS NOT NULL AND non_striker IS NOT NULL AS both_named
    FROM current_balls
    WINDOW innings AS (PARTITION BY match_id, inning ORDER BY "over", ball)
)
SELECT
    match_id, inning, wicket_no::INTEGER AS wicket_no,
    first(least(batter, non_striker) ORDER BY "over", ball) FILTER (both_named) AS player_a,
    first(greatest(batter, non_striker) ORDER BY "over", ball) FILTER (both_named) AS player_b,
    sum(scored)::BIGINT AS runs,
    count(*) AS balls,
    last(score ORDER BY "over", ball)::BIGINT AS score_at_end,
    last(is_wicket IS DISTINCT FROM 1 ORDER BY "over", ball) AS unbroken
FROM numbered
GROUP BY match_id, inning, wicket_no
