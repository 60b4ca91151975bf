SELECT sheet_id, row_idx, cohort_id, layout, register_no, semester, is_arrear,
    max(cell_text) FILTER (col_idx = result_col) AS result,
    max(cell_text) FILTER (col_idx = gpa_col) AS gpa,
    max(cell_text) FILTER (col_idx = cgpa_col) AS cgpa,
    max(cell_text) FILTER (col_idx = reappear_col) AS no_of_subjects_reappear
FROM valid_ids
JOIN classify_sheets USING (sheet_id)
JOIN resolve_columns USING (sheet_id)
JOIN filled_cells USING (sheet_id, row_idx)
WHERE layout IN ('wide', 'summary_only')
GROUP BY ALL
