SELECT
    season, inning, "over", count(*) AS overs, avg(runs) AS mean_runs,
    max(runs)::BIGINT AS most_runs, avg(wickets) AS mean_wickets
FROM (
    SELECT match_id, inning, "over", sum(scored) AS runs, count(*) FILTER (is_wicket = 1) AS wickets
    FROM current_balls
    WHERE inning IN (1, 2) AND "over" BETWEEN 0 AND 19
    GROUP BY ALL
) LEFT JOIN current_matches USING (match_id)
GROUP BY ALL
