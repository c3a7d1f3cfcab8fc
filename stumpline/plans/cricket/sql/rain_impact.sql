SELECT
    season, rained,
    count(*) AS matches,
    count(*) FILTER (result = 'wickets') AS chases_won,
    count(*) FILTER (result = 'runs') AS defences_won,
    avg(numbers.target_runs) AS mean_target_runs,
    avg(numbers.target_overs) AS mean_target_overs
FROM current_matches
JOIN (SELECT DISTINCT record_id, target_runs, target_overs FROM served_matches) numbers
    USING (record_id)
GROUP BY season, rained
