-- The first three cells of the rows of single-student sheets, and the verdict on them.
SELECT *,
    try_cast(trunc(if(regexp_full_match(a, $decimal), try_cast(a AS DOUBLE), NULL)) AS INT)
        AS semester,
    CASE
        WHEN a ILIKE 'sem%' THEN 'header'
        WHEN semester IS NULL THEN 'bad_semester'
        WHEN b = '' THEN 'missing_code'
        WHEN b ILIKE 'sub%' AND c ILIKE 'grade%' THEN 'header'
        WHEN c = '' THEN 'missing_grade'
        ELSE 'attempt'
    END AS verdict,
    upper(b) AS subject_code
FROM (
    SELECT sheet_id, cohort_id, row_idx,
        coalesce(max(stripped) FILTER (col_idx = 1), '') AS a,
        coalesce(max(stripped) FILTER (col_idx = 2), '') AS b,
        coalesce(max(stripped) FILTER (col_idx = 3), '') AS c
    FROM classify_sheets
    JOIN filled_cells USING (sheet_id)
    WHERE layout = 'vertical' AND row_idx >= 3
        AND sheet_id IN (SELECT sheet_id FROM filled_cells WHERE row_idx = 1 AND stripped <> '')
    GROUP BY ALL
)
WHERE a || b || c <> ''
