WITH overs AS (
    SELECT
        match_id, inning, bowler, "over",
        count(*) FILTER (legal) AS bowled,
        sum(CASE WHEN extras_type IN ('byes', 'legbyes') THEN 0 ELSE scored END) AS conceded,
        count(*) FILTER (bowlers_wicket) AS taken
    FROM current_balls
    WHERE bowler IS NOT NULL
    GROUP BY ALL
)
SELECT
    match_id, inning, bowler,
    sum(bowled)::BIGINT AS legal_balls,
    count(*) FILTER (bowled >= 6 AND conceded = 0) AS maidens,
    sum(conceded)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets,
    6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM overs
GROUP BY match_id, inning, bowler
