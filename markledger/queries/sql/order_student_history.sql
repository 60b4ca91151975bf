SELECT entry_id, cohort_id, register_no, semester, is_arrear, subject_code, grade,
    row_number() OVER (
        PARTITION BY cohort_id ORDER BY register_no, coalesce(semester, -1), is_arrear DESC,
        entry_id
    ) AS position
FROM mark_entries
