SELECT cohort_id, register_no, source, college_code, programme, intake_year,
    total_subjects_attempted, total_subjects_passed, arrear_subjects_attempted,
    current_semester_attempts, gender, community,
    if(regexp_full_match(gpa, $decimal), try_cast(gpa AS DOUBLE), NULL) AS gpa,
    if(regexp_full_match(cgpa, $decimal), try_cast(cgpa AS DOUBLE), NULL) AS cgpa,
    all_clear
FROM (
    SELECT *, 1 AS precedence, 'feed' AS source FROM <student_overall>
    UNION ALL SELECT *, 2, 'workbook' FROM <uploaded_students>
    UNION ALL SELECT *, 3, 'landed' FROM <landed_students>
    UNION ALL SELECT *, 4, 'archive' FROM <archived_students>
)
LEFT JOIN cohorts USING (cohort_id)
QUALIFY precedence = min(precedence) OVER (PARTITION BY cohort_id, register_no)
