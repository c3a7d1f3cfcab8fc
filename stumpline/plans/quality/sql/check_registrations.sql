WITH appearances AS (
    SELECT match_id, batter, batting_team, min(bowled_at) AS batted_at
    FROM current_balls
    WHERE batter IS NOT NULL AND batting_team IS NOT NULL AND bowled_at IS NOT NULL
    GROUP BY ALL
),
namesakes AS (
    SELECT
        appearances.*, team,
        (
            SELECT coalesce(min(later.sent_at), 'infinity') FROM player_records AS later
            WHERE later.player_id = listed.player_id AND later.record_id > listed.record_id
        ) AS replaced_at,
        CASE
            WHEN team = batting_team THEN 1
            WHEN upper(regexp_replace(team, '[\s\pZ]', '', 'g'))
                = upper(regexp_replace(batting_team, '[\s\pZ]', '', 'g')) THEN 2
            WHEN team IS NULL THEN 3
            ELSE 4
        END AS fit
    FROM appearances JOIN player_records AS listed
        ON upper(regexp_replace(name, '[\s\pZ]', '', 'g'))
            = upper(regexp_replace(batter, '[\s\pZ]', '', 'g'))
        AND sent_at <= batted_at
)
SELECT
    appearances.*, team AS registered_team,
    coalesce(['registered', 'team_spelling', 'no_team', 'other_team'][fit], 'unregistered') AS finding
FROM appearances
LEFT JOIN (FROM namesakes WHERE replaced_at > batted_at) USING (match_id, batter, batting_team)
QUALIFY finding != 'registered' AND row_number() OVER (
    PARTITION BY match_id, batter, batting_team ORDER BY fit, replaced_at DESC, team DESC
) = 1
