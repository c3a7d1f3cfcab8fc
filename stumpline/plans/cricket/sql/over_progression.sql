WITH overs AS (
    SELECT
        match_id, inning, "over",
        sum(scored)::BIGINT AS runs, count(*) FILTER (is_wicket = 1) AS wickets
    FROM current_balls
    GROUP BY ALL
),
running AS (
    SELECT
        *,
        (sum(runs) OVER so_far)::BIGINT AS runs_so_far,
        (sum(wickets) OVER so_far)::BIGINT AS wickets_so_far
    FROM overs
    WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY "over")
)
SELECT
    *,
    CASE WHEN inning = 2 THEN runs_so_far - (
        SELECT sum(CASE WHEN overs."over" <= running."over" THEN overs.runs ELSE 0 END)::BIGINT
        FROM overs
        WHERE overs.match_id = running.match_id AND overs.inning = 1
    ) END AS runs_ahead
FROM running
