SELECT
    batter, bowler,
    count(DISTINCT match_id) AS matches,
    count(*) FILTER (faced) AS balls_faced,
    count(*) FILTER (faced AND off_bat = 0) AS dots,
    sum(off_bat)::BIGINT AS runs,
    count(*) FILTER (bowlers_wicket AND player_dismissed = batter) AS dismissals,
    100 * runs / nullif(balls_faced, 0) AS strike_rate
FROM current_balls
WHERE batter IS NOT NULL AND bowler IS NOT NULL
GROUP BY batter, bowler
