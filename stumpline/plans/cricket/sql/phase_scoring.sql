WITH phased AS (
    SELECT
        *,
        CASE WHEN "over" <= 5 THEN 'powerplay' WHEN "over" <= 14 THEN 'middle' ELSE 'death' END
            AS phase
    FROM current_balls LEFT JOIN (SELECT match_id, season FROM current_matches) USING (match_id)
    WHERE inning IN (1, 2) AND "over" BETWEEN 0 AND 19
)
SELECT
    (3 - grouping(season) - grouping(batting_team) - grouping(phase))::INTEGER AS level,
    season, batting_team, phase,
    count(*) AS balls,
    sum(scored)::BIGINT AS runs,
    count(*) FILTER (is_wicket = 1) AS wickets,
    count(*) FILTER (off_bat IN (4, 6)) AS boundaries
FROM phased
GROUP BY ROLLUP (season, batting_team, phase)
HAVING count(*) > 0
