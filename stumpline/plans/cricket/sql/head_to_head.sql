SELECT
    team_a, team_b, count(*) AS played,
    count(*) FILTER (winner = team_a) AS a_wins, count(*) FILTER (winner = team_b) AS b_wins,
    played - a_wins - b_wins AS undecided, max(match_day) AS last_met
FROM (
    SELECT *, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b
    FROM current_matches
    WHERE team1 <> team2
)
GROUP BY team_a, team_b
