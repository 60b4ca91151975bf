WITH sat AS (
    SELECT DISTINCT cohort_id, register_no, semester
    FROM build_master_attempts
    WHERE subject_code IS NOT NULL
),
expected AS (
    SELECT cohort_id, register_no, all_clear,
        unnest(generate_series(1, coalesce(current_semester, 8))) AS semester
    FROM (
        SELECT cohort_id, register_no,
            coalesce(bool_and(pass_flag) FILTER (subject_code IS NOT NULL), false)::INT AS all_clear
        FROM build_master_attempts
        GROUP BY ALL
    )
    LEFT JOIN cohort_semesters USING (cohort_id)
)
SELECT cohort_id, register_no, count(*) AS missing_count,
    string_agg(semester, ', ' ORDER BY semester) AS missing_semesters,
    count(*) FILTER (held IS NULL) AS missing_for_cohort, all_clear
FROM expected
ANTI JOIN sat USING (cohort_id, register_no, semester)
LEFT JOIN (SELECT DISTINCT cohort_id, semester, true AS held FROM sat) USING (cohort_id, semester)
GROUP BY ALL
