WITH sides AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY team ORDER BY match_day, match_id) AS place,
        count(*) OVER (PARTITION BY team) AS played
    FROM (
        SELECT match_id, match_day, winner, unnest([team1, team2]) AS team
        FROM current_matches
        WHERE team1 <> team2 AND match_day IS NOT NULL
    )
),
streaks AS (
    SELECT
        team, count(*) AS wins, min(match_day) AS began, max(match_day) AS ended,
        min(place) AS first_place, bool_or(place = played) AS is_current
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY team ORDER BY place) AS island
        FROM sides
        WHERE winner = team
    )
    GROUP BY team, island
)
SELECT
    team,
    coalesce(max(wins), 0) AS longest_streak,
    first(began ORDER BY wins DESC, first_place) AS first_day,
    first(ended ORDER BY wins DESC, first_place) AS last_day,
    coalesce(max(wins) FILTER (is_current), 0) AS current_streak
FROM (SELECT DISTINCT team FROM sides) LEFT JOIN streaks USING (team)
GROUP BY team
