SELECT sheet_id, row_idx, cohort_id, register_no, student_name, semester, subject_code,
    subject_name, credit, catalog_semester,
    upper(regexp_replace(c, '$space', '', 'g')) AS grade,
    CASE grade $points END AS grade_point,
    if(grade_point >= 5, 'Pass', 'Fail') AS result,
    if(semester < coalesce(current_semester, 8), 'Y', 'N') AS is_arrear
FROM catalogued_attempts
JOIN (
    SELECT sheet_id,
        arg_min(stripped, col_idx) FILTER (row_idx = 1) AS register_no,
        arg_min(stripped, col_idx) FILTER (row_idx = 2) AS student_name
    FROM filled_cells
    WHERE stripped <> ''
    GROUP BY sheet_id
) USING (sheet_id)
LEFT JOIN cohort_semesters USING (cohort_id)
