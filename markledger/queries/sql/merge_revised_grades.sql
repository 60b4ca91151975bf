SELECT cohort_id, register_no, semester, subject_code, exam_session, entry_id, grade
FROM mark_entries
WHERE subject_code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cohort_id, register_no, semester, subject_code, exam_session
    ORDER BY published_at DESC NULLS LAST, entry_id DESC
)
