SELECT sheet_id, row_idx, cohort_id, register_no, semester,
    nullif(trim(gpa, $padding), '') AS printed, coalesce(earned, 0) AS credits,
    round_even(points / earned * 100, 0) / 100 AS computed,
    CASE
        WHEN printed IS NULL THEN 'not_printed'
        WHEN NOT regexp_full_match(printed, $decimal) THEN 'not_a_number'
        WHEN try_cast(printed AS DOUBLE) NOT BETWEEN 0 AND 10 THEN 'out_of_range'
        WHEN computed IS NULL THEN 'not_computable'
        WHEN abs(try_cast(printed AS DOUBLE) - computed) > 0.015 THEN 'differs'
        ELSE 'agrees'
    END AS finding
FROM sheet_student_rows
LEFT JOIN (
    SELECT sheet_id, row_idx, sum(credit ORDER BY col_idx) AS earned,
        sum(credit * CASE upper(grade) $points END ORDER BY col_idx) AS points
    FROM unpivot_wide_attempts
    WHERE credit > 0 AND isfinite(credit) AND CASE upper(grade) $points END > 0
    GROUP BY ALL
) USING (sheet_id, row_idx)
WHERE layout = 'wide'
