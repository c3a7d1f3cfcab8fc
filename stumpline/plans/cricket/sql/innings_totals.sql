WITH teams AS (
    SELECT match_id, inning, batting_team
    FROM current_balls
    WHERE batting_team IS NOT NULL
    GROUP BY match_id, inning, batting_team
    QUALIFY row_number() OVER (PARTITION BY match_id, inning ORDER BY count(*) DESC, batting_team) = 1
)
SELECT
    match_id, inning, teams.batting_team,
    sum(scored)::BIGINT AS runs,
    sum(coalesce(extra_runs, 0))::BIGINT AS extras,
    count(*) FILTER (is_wicket = 1) AS wickets,
    count(*) FILTER (off_bat = 4) AS fours,
    count(*) FILTER (off_bat = 6) AS sixes,
    count(*) FILTER (legal) AS legal_balls,
    6 * runs / nullif(legal_balls, 0) AS run_rate
FROM current_balls LEFT JOIN teams USING (match_id, inning)
GROUP BY match_id, inning, teams.batting_team
