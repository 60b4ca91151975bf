SELECT sheet_id, row_idx, col_idx, register_no, subject_code, stripped AS grade,
    CASE
        WHEN grade_result IS NOT NULL THEN grade_result
        WHEN lower(trim(result, $padding)) IN ('pass', 'p', 'passed') THEN 'Pass'
        WHEN lower(trim(result, $padding)) IN ('fail', 'f', 'failed') THEN 'Fail'
        ELSE result
    END AS result,
    grade_result IS NULL AS used_fallback
FROM grade_cells
WHERE upper(stripped) NOT IN ($blanks)
