WITH targets AS (
    SELECT
        match_id,
        TRY_CAST(target_runs AS INTEGER) AS target,
        6 * TRY_CAST(split_part(target_overs, '.', 1) AS INTEGER)
            + TRY_CAST('0' || split_part(target_overs, '.', 2) AS INTEGER) AS allowed
    FROM current_matches
    WHERE regexp_full_match(target_runs, '\d{1,4}')
        AND regexp_full_match(target_overs, '\d{1,2}(\.[0-5])?')
)
SELECT
    match_id, "over", ball,
    (target - sum(scored) OVER so_far)::BIGINT AS runs_needed,
    allowed - count(*) FILTER (legal) OVER so_far AS balls_left,
    10 - count(*) FILTER (is_wicket = 1) OVER so_far AS wickets_left,
    CASE WHEN runs_needed > 0 AND balls_left > 0 THEN 6 * runs_needed / balls_left END
        AS required_rate
FROM current_balls JOIN targets USING (match_id)
WHERE inning = 2
WINDOW so_far AS (PARTITION BY match_id ORDER BY "over", ball)
