SELECT
    match_id, stated_target, counted_target,
    CASE
        WHEN stated_target IS NULL THEN 'no_target'
        WHEN counted_target IS NULL THEN 'no_balls'
        WHEN rained THEN 'rain'
        WHEN stated_target = counted_target THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM current_matches
JOIN (SELECT DISTINCT record_id, target_runs AS stated_target FROM served_matches) USING (record_id)
LEFT JOIN (
    SELECT match_id, (1 + sum(scored))::BIGINT AS counted_target
    FROM current_balls
    WHERE inning = 1
    GROUP BY match_id
) USING (match_id)
