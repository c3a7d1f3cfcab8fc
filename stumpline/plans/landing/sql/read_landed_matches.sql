WITH picked AS (
    SELECT
        file_id, body.line_no,
        [
            nullif(body.cells[list_position(head.cells, name)], '')
            FOR name IN [
                'id', 'season', 'date', 'venue', 'team1', 'team2', 'winner', 'result',
                'result_margin', 'target_runs', 'target_overs', 'method', 'player_id'
            ]
        ] AS cell
    FROM landed_lines body JOIN landed_lines head USING (file_id)
    WHERE body.entity = 'matches' AND head.is_header AND NOT body.is_header
)
SELECT
    file_id, line_no,
    CASE WHEN regexp_full_match(cell[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(cell[1] AS BIGINT) END AS id,
    cell[2] AS season, cell[3] AS date, cell[4] AS venue, cell[5] AS team1, cell[6] AS team2,
    cell[7] AS winner, cell[8] AS result, cell[9] AS result_margin, cell[10] AS target_runs,
    cell[11] AS target_overs, cell[12] AS method, cell[13] AS player_id
FROM picked
