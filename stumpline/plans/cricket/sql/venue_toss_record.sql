SELECT
    venue, toss_decision,
    count(*) AS matches,
    count(*) FILTER (winner IN (team1, team2)) AS decided,
    count(*) FILTER (winner IN (team1, team2) AND winner = toss_winner) AS toss_winner_wins,
    count(*) FILTER (winner = team1) AS host_wins,
    toss_winner_wins / nullif(decided, 0) AS toss_win_rate
FROM current_matches
GROUP BY venue, toss_decision
