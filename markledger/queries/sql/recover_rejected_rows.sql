WITH mistyped AS (
    SELECT r.sheet_id, r.row_idx, cohort_id, nullif(c.label, '') AS typed_name,
        regexp_replace(regexp_replace(trim(raw_id, $padding), '\.0$$', ''), '[^0-9]', '', 'g') AS d
    FROM rejected_register_rows r
    LEFT JOIN (
        SELECT sheet_id, min(col_idx) AS col_idx
        FROM filled_cells
        WHERE row_idx = 1 AND label IN ('name', 'student name', 'student')
        GROUP BY sheet_id
    ) USING (sheet_id)
    LEFT JOIN filled_cells c USING (sheet_id, row_idx, col_idx)
    WHERE reason <> 'label'
),
candidates AS (
    SELECT cohort_id, register_no, NULL AS known_as FROM build_master_attempts
    UNION
    SELECT cohort_id, trim(register_no, $padding),
        lower(regexp_replace(trim(student_name, $padding), '$space+', ' ', 'g'))
    FROM biodata
),
fitting AS (
    SELECT sheet_id, row_idx, m.cohort_id,
        list(DISTINCT register_no) FILTER (register_no = d) AS by_digits,
        list(DISTINCT register_no) FILTER (known_as = typed_name) AS by_name,
        list(DISTINCT register_no) FILTER (length(d) > 3 AND suffix(register_no, d)) AS by_suffix
    FROM mistyped m
    LEFT JOIN candidates c
        ON c.cohort_id = m.cohort_id AND regexp_full_match(register_no, '[0-9]{6,}')
    GROUP BY ALL
),
matched AS (
    SELECT sheet_id, row_idx, cohort_id,
        CASE 1
            WHEN len(by_digits) THEN by_digits[1]
            WHEN len(by_name) THEN by_name[1]
            WHEN len(by_suffix) THEN by_suffix[1]
        END AS register_no,
        CASE 1
            WHEN len(by_digits) THEN 'digits'
            WHEN len(by_name) THEN 'name'
            WHEN len(by_suffix) THEN 'suffix'
        END AS matched_by
    FROM fitting
)
SELECT sheet_id, row_idx, cohort_id, register_no, matched_by,
    count(register_no) FILTER (mark IN ($passing, $failing)) AS attempts,
    count(register_no) FILTER (mark IN ($failing)) AS failures,
    failures > 0 AND coalesce(was_clear, false) AS false_clear
FROM matched
LEFT JOIN (
    SELECT sheet_id, row_idx, upper(stripped) AS mark
    FROM filled_cells
    JOIN detect_subject_columns USING (sheet_id, col_idx)
) USING (sheet_id, row_idx)
LEFT JOIN (
    SELECT cohort_id, register_no, bool_and(pass_flag) AS was_clear
    FROM build_master_attempts
    WHERE subject_code IS NOT NULL
    GROUP BY ALL
) USING (cohort_id, register_no)
GROUP BY sheet_id, row_idx, cohort_id, register_no, matched_by, was_clear
