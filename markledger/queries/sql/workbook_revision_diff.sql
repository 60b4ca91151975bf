WITH revisions AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_path ORDER BY file_id) AS previous_file_id
    FROM workbook_files
    WHERE file_id IN (SELECT file_id FROM decoded_sheets WHERE sheet_idx > 0)
    QUALIFY previous_file_id IS NOT NULL
), earlier AS (
    SELECT r.*, sheet_name, row_idx, col_idx, cell_text AS old_text
    FROM revisions r
    JOIN decoded_cells c ON c.file_id = r.previous_file_id
), later AS (
    SELECT r.*, sheet_name, row_idx, col_idx, cell_text AS new_text
    FROM revisions r
    JOIN decoded_cells c ON c.file_id = r.file_id
)
SELECT file_id, previous_file_id, sheet_name, row_idx, col_idx,
    CASE
        WHEN old_text IS NULL THEN 'added' WHEN new_text IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    old_text, new_text
FROM earlier
FULL JOIN later USING (file_id, previous_file_id, sheet_name, row_idx, col_idx)
WHERE old_text IS DISTINCT FROM new_text
