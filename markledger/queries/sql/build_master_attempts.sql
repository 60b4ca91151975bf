SELECT cohort_id, sheet_id, row_idx, col_idx, register_no, student_name, semester, subject_code,
    subject_name, credit, grade, grade_point, result,
    if(semester = coalesce(current_semester, 8), coalesce(gpa, sheet_gpa), gpa) AS gpa,
    cgpa, no_of_subjects_reappear, 'Apr-May 2025' AS exam_session, sheet_name AS source_sheet,
    is_arrear, catalog_semester,
    if(cohort_id IN (SELECT cohort_id FROM clean_biodata), gender, 'Unknown') AS gender,
    if(cohort_id IN (SELECT cohort_id FROM clean_biodata), community, 'Unknown') AS community,
    nullif(lower(trim(result, $padding)), '') AS result_norm,
    subject_code IS NOT NULL AND coalesce(result_norm IN ('pass', 'p', 'passed'), false)
        AS pass_flag,
    if(semester = coalesce(current_semester, 8) AND is_arrear = 'N', 'Y', 'N')
        AS is_current_semester
FROM (
    SELECT * FROM unpivot_wide_attempts
    UNION ALL BY NAME
    SELECT *, 0 AS col_idx FROM sheet_student_rows WHERE layout = 'summary_only'
    UNION ALL BY NAME
    SELECT v.*, 3 AS col_idx, g.gpa AS sheet_gpa
    FROM parse_vertical_attempts v
    JOIN semester_gpa g USING (sheet_id)
)
JOIN result_sheets USING (sheet_id, cohort_id)
LEFT JOIN cohort_semesters USING (cohort_id)
LEFT JOIN clean_biodata USING (cohort_id, register_no)
