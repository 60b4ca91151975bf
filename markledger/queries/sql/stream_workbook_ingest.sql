SELECT file_path, file_id, cohort_id,
    file_id IN (SELECT file_id FROM decoded_sheets WHERE sheet_idx > 0) AS readable,
    count(DISTINCT sheet_idx) AS sheets, count(cell_text) AS cells
FROM (
    SELECT *
    FROM workbook_files
    WHERE kind = 'results'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY file_path)
)
LEFT JOIN decoded_cells USING (file_id)
GROUP BY file_path, file_id, cohort_id
