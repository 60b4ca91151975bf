SELECT file_id, sheet_idx, s.sheet_name,
    CASE
        WHEN sheet_idx = 0 THEN 'unreadable_file'
        WHEN damaged THEN 'unreadable_sheet'
        WHEN count(cell_text) = 0 THEN 'blank'
        ELSE 'ok'
    END AS status,
    count(cell_text) AS cell_count, max(row_idx) AS last_row, max(col_idx) AS last_col
FROM decoded_sheets s
LEFT JOIN decoded_cells USING (file_id, sheet_idx)
GROUP BY file_id, sheet_idx, s.sheet_name, damaged
