WITH scores AS (
    SELECT batter, match_id, match_day, sum(off_bat)::BIGINT AS runs
    FROM current_balls JOIN current_matches USING (match_id)
    WHERE inning IN (1, 2) AND batter IS NOT NULL AND match_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    avg(runs) OVER (career ROWS 4 PRECEDING) AS form,
    (match_day - lag(match_day) OVER career)::INTEGER AS days_since_last,
    coalesce(runs > max(runs) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        AS career_best
FROM scores
WINDOW career AS (PARTITION BY batter ORDER BY match_day, match_id)
