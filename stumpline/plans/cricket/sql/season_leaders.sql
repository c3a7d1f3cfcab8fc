WITH balls AS (
    SELECT season, current_balls.*
    FROM current_balls JOIN current_matches USING (match_id)
    WHERE inning IN (1, 2) AND regexp_full_match(season, '\d{4}')
),
totals AS (
    SELECT season, 'runs' AS category, batter AS player, sum(off_bat)::BIGINT AS total
    FROM balls GROUP BY ALL
    UNION ALL SELECT season, 'sixes', batter, count(*) FROM balls WHERE off_bat = 6 GROUP BY ALL
    UNION ALL SELECT season, 'wickets', bowler, count(*) FROM balls WHERE bowlers_wicket GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY season, category ORDER BY total DESC))::INTEGER AS position
FROM totals
WHERE player IS NOT NULL AND total >= 1
QUALIFY position <= 5
