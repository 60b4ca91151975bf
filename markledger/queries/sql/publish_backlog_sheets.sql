WITH master AS (SELECT * FROM run_workbook_consolidation),
axes AS (
    SELECT cohort_id,
        if(total_semesters > 0, total_semesters, coalesce(nullif(current_semester, 0), 8)) AS t,
        greatest(t, list_max(seen)) AS reach,
        if(list_count(semester_numbers) > 0, list_distinct(semester_numbers), list_filter(
            generate_series(1, if(reach < 1, 8, reach)),
            lambda n: n <= greatest(t, 8) OR list_contains(seen, n)
        )) AS axis
    FROM (SELECT cohort_id, list(DISTINCT semester) AS seen FROM master GROUP BY ALL)
    LEFT JOIN cohorts USING (cohort_id)
),
students AS (
    SELECT cohort_id, register_no, row_number() OVER (
        PARTITION BY cohort_id ORDER BY min([file_id, sheet_idx, row_idx, col_idx])
    ) AS position
    FROM master
    GROUP BY cohort_id, register_no
),
owed AS (
    SELECT cohort_id, register_no, semester, subject_code
    FROM master
    GROUP BY ALL
    HAVING NOT bool_or(pass_flag)
)
SELECT cohort_id, register_no, semester, count(subject_code) AS arrear_count, position
FROM students
JOIN (SELECT cohort_id, unnest(axis)::INT AS semester FROM axes) USING (cohort_id)
LEFT JOIN owed USING (cohort_id, register_no, semester)
GROUP BY ALL
