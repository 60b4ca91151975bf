SELECT sheet_id, cohort_id, register_no, coalesce(sum(weight), 0) AS credits,
    printf('%.2f', round_even(sum(weight * grade_point) / sum(weight) * 100, 0) / 100) AS gpa
FROM (
    SELECT *, coalesce(current_semester, 8) AS present,
        CASE
            WHEN semester = present AND credit > 0 AND grade_point >= 5
                AND (catalog_semester IS NULL OR catalog_semester = present)
            THEN credit
        END AS weight
    FROM parse_vertical_attempts
    LEFT JOIN cohort_semesters USING (cohort_id)
)
GROUP BY sheet_id, cohort_id, register_no
