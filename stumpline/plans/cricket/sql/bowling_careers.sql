WITH overs AS (
    SELECT
        bowler, match_id, inning, "over",
        count(*) FILTER (legal) AS balls,
        sum(CASE WHEN extras_type IN ('byes', 'legbyes') THEN 0 ELSE scored END) AS runs,
        count(*) FILTER (bowlers_wicket) AS taken
    FROM current_balls
    WHERE inning IN (1, 2) AND bowler IS NOT NULL
    GROUP BY ALL
),
spells AS (
    SELECT
        bowler, sum(balls) AS balls, sum(runs) AS runs, sum(taken) AS taken,
        count(*) FILTER (overs.balls >= 6 AND overs.runs = 0) AS scoreless
    FROM overs
    GROUP BY bowler, match_id, inning
)
SELECT
    bowler, count(*) AS innings, sum(balls)::BIGINT AS legal_balls,
    sum(scoreless)::BIGINT AS maidens, sum(runs)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets, count(*) FILTER (taken >= 5) AS five_wicket_innings,
    max(taken)::BIGINT AS best_wickets, first(runs ORDER BY taken DESC, runs)::BIGINT AS best_runs,
    runs_conceded / nullif(wickets, 0) AS average,
    6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM spells
GROUP BY bowler
