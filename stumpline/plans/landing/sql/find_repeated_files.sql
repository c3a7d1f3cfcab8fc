SELECT
    file_id, entity, path,
    first_value(file_id) OVER copies AS first_file_id,
    (row_number() OVER copies)::INTEGER AS copy_no
FROM landing_files
WHERE content <> ''
WINDOW copies AS (PARTITION BY entity, content ORDER BY landed_at, file_id)
QUALIFY copy_no > 1
