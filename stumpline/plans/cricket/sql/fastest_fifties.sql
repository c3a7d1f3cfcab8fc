WITH running AS (
    SELECT
        *, sum(off_bat) OVER own AS score, count(*) FILTER (faced) OVER own AS balls_faced
    FROM current_balls
    WHERE batter IS NOT NULL
    WINDOW own AS (PARTITION BY match_id, inning, batter ORDER BY "over", ball)
),
reached AS (
    SELECT match_id, inning, batter, milestone, "over", ball, balls_faced
    FROM running JOIN (VALUES (50), (100)) milestones (milestone) ON score >= milestone
    QUALIFY row_number()
        OVER (PARTITION BY match_id, inning, batter, milestone ORDER BY "over", ball) = 1
)
SELECT *, rank() OVER (PARTITION BY milestone ORDER BY balls_faced) AS position FROM reached
