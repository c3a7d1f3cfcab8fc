SELECT DISTINCT * FROM (
    SELECT
        record_id,
        unnest([
            CASE WHEN match_id IS NULL OR inning IS NULL OR "over" IS NULL OR ball IS NULL
                THEN 'missing_key' END,
            CASE WHEN "over" NOT BETWEEN 0 AND 19 THEN 'bad_over' END,
            CASE WHEN batter_runs IS NULL OR extra_runs IS NULL OR total_runs IS NULL
                THEN 'missing_runs' END,
            CASE WHEN batter_runs < 0 OR extra_runs < 0 OR total_runs < 0 THEN 'negative_runs' END,
            CASE WHEN total_runs <> batter_runs::BIGINT + extra_runs THEN 'bad_total' END,
            CASE WHEN batter IS NULL OR bowler IS NULL OR (is_wicket = 1 AND player_dismissed IS NULL)
                THEN 'missing_player' END
        ]) AS rule,
        match_id
    FROM ball_records
)
WHERE rule IS NOT NULL
