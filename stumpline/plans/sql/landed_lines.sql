-- The non-blank lines of the landed files, each with its file's header and its unquoted cells.
WITH split AS (
    SELECT file_id, entity, regexp_split_to_array(content, '\r?\n') AS parts FROM landing_files
),
lines AS (
    SELECT file_id, entity, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split
)
SELECT
    file_id, entity, line, line_no::INTEGER AS line_no,
    first_value(line) OVER in_file AS header,
    row_number() OVER in_file = 1 AS is_header,
    [
        CASE WHEN cell LIKE '"%'
            THEN replace(regexp_extract(cell, '^"(([^"]|"")*)', 1), '""', '"')
            ELSE cell
        END
        FOR cell IN regexp_extract_all(',' || line, ',("([^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS cells
FROM lines
WHERE trim(line, ' ') <> ''
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
