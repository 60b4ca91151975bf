SELECT *, lag(gpa) OVER history AS previous_gpa,
    avg(gpa) OVER (history ROWS 2 PRECEDING) AS moving_mean,
    coalesce(previous_gpa - gpa > 1.005, false) AS sharp_fall
FROM (
    SELECT cohort_id, register_no, semester, arg_min(try_cast(printed AS DOUBLE), entry_id) AS gpa
    FROM (SELECT *, trim(gpa, $padding) AS printed FROM mark_entries)
    WHERE is_arrear = 'N' AND semester >= 1 AND regexp_full_match(printed, $decimal)
        AND try_cast(printed AS DOUBLE) BETWEEN 0 AND 10
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY cohort_id, register_no ORDER BY semester)
