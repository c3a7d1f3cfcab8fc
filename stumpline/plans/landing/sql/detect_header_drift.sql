WITH headers AS (
    SELECT file_id, entity, header, string_split(header, ',') AS names
    FROM landed_lines
    WHERE is_header
),
usual AS (
    SELECT entity, header, names
    FROM headers
    GROUP BY entity, header, names
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, header) = 1
)
SELECT
    file_id, entity,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN headers.names IF NOT list_contains(usual.names, name)]
    )), ','), '') AS added,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN usual.names IF NOT list_contains(headers.names, name)]
    )), ','), '') AS missing,
    list_has_all(headers.names, CASE entity
        WHEN 'matches'
            THEN ['date', 'method', 'player_id', 'result_margin', 'target_runs', 'target_overs']
        WHEN 'deliveries' THEN ['match_id', 'inning', 'over', 'total_runs']
        WHEN 'players' THEN ['average']
        ELSE []
    END) AS has_required
FROM headers JOIN usual USING (entity)
WHERE headers.header <> usual.header
