WITH cells AS (
    SELECT file_id, is_header, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
    FROM landed_lines
),
types AS (
    SELECT
        file_id, position,
        CASE
            WHEN bool_and(
                regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL
            ) THEN 'int'
            WHEN bool_and(
                regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
            ) THEN 'bigint'
            WHEN bool_and(
                regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            ) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(
                regexp_full_match(cell, ' *\d{4}-\d\d-\d\d *') AND TRY_CAST(cell AS DATE) IS NOT NULL
            ) THEN 'date'
        END AS fitting
    FROM cells
    WHERE NOT is_header AND cell <> ''
    GROUP BY file_id, position
)
SELECT
    file_id, position::INTEGER AS position, cell AS column_name,
    coalesce(fitting, 'string') AS inferred_type
FROM cells LEFT JOIN types USING (file_id, position)
WHERE is_header
