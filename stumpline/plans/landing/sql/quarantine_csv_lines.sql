-- Of the pieces between a line's quotes, every second one lies outside them.
WITH counted AS (
    SELECT
        *,
        len(string_split(array_to_string(string_split(line, '"')[1:-1:2], ''), ',')) AS width,
        len(string_split(array_to_string(string_split(header, '"')[1:-1:2], ''), ',')) AS expected
    FROM landed_lines
    WHERE NOT is_header
)
SELECT
    file_id, line_no, entity,
    CASE
        WHEN line = header THEN 'repeated_header'
        WHEN len(string_split(line, '"')) % 2 = 0 THEN 'open_quote'
        WHEN width < expected THEN 'too_few_cells'
        WHEN width > expected THEN 'too_many_cells'
    END AS reason,
    line
FROM counted
WHERE reason IS NOT NULL
