-- The cells where a student row meets a subject column, with the result of a known grade.
SELECT *,
    CASE
        WHEN upper(stripped) IN ($passing) THEN 'Pass'
        WHEN upper(stripped) IN ($failing) THEN 'Fail'
    END AS grade_result
FROM sheet_student_rows
JOIN filled_cells USING (sheet_id, row_idx)
JOIN detect_subject_columns USING (sheet_id, col_idx)
