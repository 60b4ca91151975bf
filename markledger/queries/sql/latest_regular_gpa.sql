SELECT cohort_id, register_no,
    arg_max(nullif(trim(gpa, $padding), ''), [coalesce(semester, -1), entry_order]) AS gpa,
    arg_max(nullif(trim(cgpa, $padding), ''), [coalesce(semester, -1), entry_order]) AS cgpa
FROM (
    SELECT *
    FROM entries
    QUALIFY is_arrear = 'N' OR NOT bool_or(is_arrear = 'N')
        OVER (PARTITION BY cohort_id, register_no)
)
GROUP BY ALL
