SELECT DISTINCT * FROM (
    SELECT
        record_id,
        unnest([
            CASE WHEN id IS NULL THEN 'missing_id' END,
            CASE WHEN NOT regexp_full_match(coalesce(season, ''), '\d{4}') THEN 'bad_season' END,
            CASE WHEN coalesce(team1 = team2, true) THEN 'bad_teams' END,
            CASE WHEN winner NOT IN (coalesce(team1, ''), coalesce(team2, ''))
                THEN 'foreign_winner' END,
            CASE WHEN result NOT IN ('runs', 'wickets', 'tie', 'no result')
                THEN 'unknown_result' END,
            CASE WHEN result IN ('runs', 'wickets') AND winner IS NULL THEN 'missing_winner' END
        ]) AS rule,
        id
    FROM match_records
)
WHERE rule IS NOT NULL
