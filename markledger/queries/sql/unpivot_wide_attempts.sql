SELECT sheet_id, row_idx, col_idx, cohort_id, register_no, semester, subject_code, credit,
    stripped AS grade, grade_result AS result, gpa, cgpa, no_of_subjects_reappear, is_arrear
FROM grade_cells
WHERE grade_result IS NOT NULL
