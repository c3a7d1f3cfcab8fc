WITH credits AS (
    SELECT fielder, dismissal_kind AS kind
    FROM current_balls
    WHERE inning IN (1, 2) AND dismissal_kind IN ('caught', 'stumped', 'run out')
    UNION ALL
    SELECT bowler, 'caught'
    FROM current_balls
    WHERE inning IN (1, 2) AND dismissal_kind = 'caught and bowled'
)
SELECT
    fielder,
    count(*) FILTER (kind = 'caught') AS catches,
    count(*) FILTER (kind = 'stumped') AS stumpings,
    count(*) FILTER (kind = 'run out') AS run_outs,
    count(*) AS dismissals
FROM credits
WHERE fielder IS NOT NULL
GROUP BY fielder
