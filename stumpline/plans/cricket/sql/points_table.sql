WITH sides AS (
    SELECT match_id, season, winner, unnest([team1, team2]) AS team, unnest([team2, team1]) AS rival
    FROM current_matches
    WHERE match_type = 'League' AND team1 <> team2
),
standings AS (
    SELECT
        season, team, count(*) AS played,
        count(*) FILTER (winner = team) AS won, count(*) FILTER (winner = rival) AS lost,
        played + won - lost AS points
    FROM sides
    GROUP BY season, team
),
rates AS (
    SELECT
        season, team,
        6 * sum(scored) FILTER (batting_team = team)
            / nullif(count(*) FILTER (batting_team = team AND legal), 0) AS rate_for,
        6 * sum(scored) FILTER (bowling_team = team)
            / nullif(count(*) FILTER (bowling_team = team AND legal), 0) AS rate_against
    FROM sides JOIN current_balls USING (match_id)
    WHERE inning IN (1, 2)
    GROUP BY season, team
)
SELECT
    standings.*,
    rank() OVER (PARTITION BY standings.season ORDER BY points DESC) AS position,
    rate_for, rate_against, rate_for - rate_against AS net_run_rate
FROM standings
LEFT JOIN rates ON rates.team = standings.team AND rates.season IS NOT DISTINCT FROM standings.season
