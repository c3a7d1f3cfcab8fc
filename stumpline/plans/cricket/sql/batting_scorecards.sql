WITH arrivals AS (
    SELECT *
    FROM (
        SELECT match_id, inning, "over", ball, 1 AS crease, batter AS player FROM current_balls
        UNION ALL SELECT match_id, inning, "over", ball, 2, non_striker FROM current_balls
    )
    WHERE player IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, inning, player ORDER BY "over", ball, crease) = 1
),
batting AS (
    SELECT
        match_id, inning, batter AS player,
        sum(off_bat)::BIGINT AS runs,
        count(*) FILTER (faced) AS balls_faced,
        count(*) FILTER (off_bat = 4) AS fours,
        count(*) FILTER (off_bat = 6) AS sixes
    FROM current_balls
    GROUP BY ALL
),
dismissals AS (
    SELECT match_id, inning, player_dismissed AS player, true AS dismissed, dismissal_kind, bowler
    FROM current_balls
    QUALIFY row_number() OVER (PARTITION BY match_id, inning, player ORDER BY "over", ball) = 1
)
SELECT
    match_id, inning, player,
    (row_number() OVER (PARTITION BY match_id, inning ORDER BY "over", ball, crease))::INTEGER
        AS position,
    coalesce(runs, 0) AS runs, coalesce(balls_faced, 0) AS balls_faced,
    coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
    dismissed IS NOT NULL AS is_out, dismissal_kind, bowler
FROM arrivals
LEFT JOIN batting USING (match_id, inning, player)
LEFT JOIN dismissals USING (match_id, inning, player)
