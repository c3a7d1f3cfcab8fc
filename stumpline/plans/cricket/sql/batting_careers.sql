WITH scores AS (
    SELECT batter, match_id, inning, sum(off_bat) AS score, count(*) FILTER (faced) AS balls
    FROM current_balls
    WHERE inning IN (1, 2) AND batter IS NOT NULL
    GROUP BY ALL
),
dismissals AS (
    SELECT player_dismissed AS batter, count(*) AS times_out
    FROM current_balls
    WHERE inning IN (1, 2) AND dismissal_kind IS DISTINCT FROM 'retired hurt'
    GROUP BY ALL
)
SELECT
    batter, count(*) AS innings, sum(score)::BIGINT AS runs, max(score)::BIGINT AS high_score,
    count(*) FILTER (score BETWEEN 50 AND 99) AS fifties, count(*) FILTER (score >= 100) AS hundreds,
    sum(balls)::BIGINT AS balls_faced, coalesce(max(times_out), 0) AS outs,
    runs / nullif(outs, 0) AS average, 100 * runs / nullif(balls_faced, 0) AS strike_rate
FROM scores LEFT JOIN dismissals USING (batter)
GROUP BY batter
