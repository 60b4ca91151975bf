WITH votes AS (
    SELECT DISTINCT sheet_id, semester, subject_code, catalog_semester
    FROM unpivot_wide_attempts
    JOIN clean_subject_catalog USING (subject_code)
    LEFT JOIN cohort_semesters USING (cohort_id)
    WHERE semester NOT BETWEEN 1 AND coalesce(current_semester, 8) AND catalog_semester IS NOT NULL
),
moves AS (
    SELECT sheet_id, catalog_semester AS moved_to
    FROM votes
    GROUP BY sheet_id, semester, catalog_semester
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY sheet_id) AND moved_to <> semester
),
filed AS (
    SELECT cohort_id, register_no, subject_code, semester, moved_to,
        coalesce(moved_to, semester) AS refiled,
        bool_or(pass_flag) OVER (PARTITION BY cohort_id, register_no, subject_code, semester) AS was,
        bool_or(pass_flag) OVER (PARTITION BY cohort_id, register_no, subject_code, refiled) AS now
    FROM build_master_attempts
    LEFT JOIN moves USING (sheet_id)
    WHERE subject_code IS NOT NULL
)
SELECT cohort_id, register_no, count(moved_to) AS moved_attempts,
    count(DISTINCT (semester, subject_code)) FILTER (NOT was) AS old_backlog,
    count(DISTINCT (refiled, subject_code)) FILTER (NOT now) AS new_backlog
FROM filed
GROUP BY ALL
HAVING moved_attempts > 0
