WITH innings AS (
    SELECT match_id, inning, sum(scored)::BIGINT AS runs, count(*) FILTER (is_wicket = 1) AS lost
    FROM current_balls
    GROUP BY ALL
),
counted AS (
    SELECT
        match_id,
        ['wickets', 'tie', 'runs'][sign(setting.runs - chasing.runs) + 2] AS counted_result,
        CASE counted_result
            WHEN 'runs' THEN setting.runs - chasing.runs
            WHEN 'wickets' THEN 10 - chasing.lost
        END AS counted_margin
    FROM innings AS setting JOIN innings AS chasing USING (match_id)
    WHERE setting.inning = 1 AND chasing.inning = 2
),
overs AS (
    SELECT match_id, inning, "over", count(*) < max(ball) AS lacks_a_ball
    FROM current_balls
    WHERE inning IN (1, 2) AND "over" BETWEEN 0 AND 19 AND ball >= 1
    GROUP BY ALL
),
gaps AS (
    SELECT match_id FROM overs
    GROUP BY match_id, inning
    HAVING bool_or(lacks_a_ball) OR count(*) <= max("over")
),
stated AS (
    SELECT DISTINCT
        record_id, result_margin AS stated_margin,
        lower(regexp_replace(method, '[\s\pZ]', '', 'g')) AS plain_method,
        lower(regexp_replace(result, '[\s\pZ]', '', 'g')) AS plain_result
    FROM served_matches
)
SELECT
    match_id, result AS stated_result, stated_margin, counted_result, counted_margin,
    CASE
        WHEN counted_result IS NULL THEN 'no_balls'
        WHEN plain_result = 'noresult' THEN 'abandoned'
        WHEN plain_method = 'd/l' THEN 'rain'
        WHEN plain_result = counted_result
            AND (counted_result = 'tie' OR stated_margin = counted_margin) THEN 'agrees'
        WHEN match_id IN (FROM gaps) THEN 'incomplete'
        WHEN plain_result = counted_result THEN 'margin_differs'
        ELSE 'result_differs'
    END AS status
FROM current_matches JOIN stated USING (record_id) LEFT JOIN counted USING (match_id)
