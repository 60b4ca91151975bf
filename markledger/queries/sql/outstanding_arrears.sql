SELECT cohort_id, register_no, semester, count(*) FILTER (NOT passed) AS arrear_count,
    string_agg(subject_code, ', ' ORDER BY subject_code) FILTER (NOT passed) AS subjects
FROM enrolments
GROUP BY ALL
