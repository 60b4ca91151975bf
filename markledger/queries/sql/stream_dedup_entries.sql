SELECT DISTINCT cohort_id, register_no, semester, subject_code, exam_session,
    nullif(upper(trim(grade, $padding)), '') AS grade
FROM mark_entries
WHERE subject_code IS NOT NULL
