WITH headed AS (
    SELECT file_id,
        coalesce(
            min(col_idx) FILTER (header LIKE '%subject code%'),
            min(col_idx) FILTER (header LIKE '%code%')
        ) AS code_col,
        coalesce(
            min(col_idx) FILTER (header LIKE '%subject name%'),
            min(col_idx) FILTER (header LIKE '%name%')
        ) AS name_col,
        min(col_idx) FILTER (header LIKE '%credit%') AS credit_col,
        coalesce(
            min(col_idx) FILTER (header LIKE '%semester%'),
            min(col_idx) FILTER (header LIKE '%sem%')
        ) AS semester_col
    FROM first_sheet_cells
    WHERE kind = 'catalog'
    GROUP BY file_id
), lines AS (
    SELECT file_id, row_idx, cohort_id,
        upper(max(stripped) FILTER (col_idx = code_col)) AS subject_code,
        nullif(max(stripped) FILTER (col_idx = name_col), '') AS subject_name,
        max(stripped) FILTER (col_idx = credit_col AND regexp_full_match(stripped, $decimal)) AS c,
        max(stripped) FILTER (col_idx = semester_col AND regexp_full_match(stripped, $decimal)) AS s
    FROM first_sheet_cells
    JOIN headed USING (file_id)
    WHERE row_idx > 1
    GROUP BY ALL
)
SELECT cohort_id, subject_code, subject_name, c::DOUBLE AS credit,
    try_cast(trunc(s::DOUBLE) AS INT) AS catalog_semester
FROM lines
WHERE subject_code <> ''
QUALIFY 1 = row_number()
    OVER (PARTITION BY cohort_id, subject_code ORDER BY file_id DESC, row_idx DESC)
