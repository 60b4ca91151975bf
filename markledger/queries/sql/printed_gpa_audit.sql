SELECT cohort_id, register_no, semester, printed, round_even(earned * 100, 0) / 100 AS computed,
    CASE
        WHEN NOT regexp_full_match(printed, $decimal) THEN 'not_a_number'
        WHEN try_cast(printed AS DOUBLE) NOT BETWEEN 0 AND 10 THEN 'out_of_range'
        WHEN abs(try_cast(printed AS DOUBLE) - computed) > 0.015 THEN 'differs'
    END AS finding
FROM regular_semesters
WHERE finding IS NOT NULL
