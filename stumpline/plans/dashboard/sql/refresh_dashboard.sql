WITH seasons AS (
    SELECT season, count(*) AS match_rows, count(*) FILTER (rained) AS rained_rows
    FROM match_records
    GROUP BY season
),
balls AS (
    SELECT season, ball_records.* FROM ball_records JOIN current_matches USING (match_id)
),
scoring AS (
    SELECT season, count(*) AS records, sum(scored) AS total, count(*) FILTER (is_wicket = 1) AS fell
    FROM balls
    GROUP BY season
),
leaders AS (
    SELECT season, batter AS top_scorer, sum(off_bat)::BIGINT AS top_scorer_runs
    FROM balls
    WHERE batter IS NOT NULL
    GROUP BY season, batter
    QUALIFY row_number() OVER (PARTITION BY season ORDER BY top_scorer_runs DESC, batter) = 1
)
SELECT
    seasons.*, coalesce(records, 0) AS ball_rows, coalesce(total, 0)::BIGINT AS runs,
    coalesce(fell, 0) AS wickets, top_scorer, top_scorer_runs
FROM seasons
LEFT JOIN scoring ON scoring.season IS NOT DISTINCT FROM seasons.season
LEFT JOIN leaders ON leaders.season IS NOT DISTINCT FROM seasons.season
