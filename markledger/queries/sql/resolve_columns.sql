SELECT sheet_id, id_col, result_col,
    list_min(list_filter(gpa_cols, lambda c: c IS DISTINCT FROM cgpa_col)) AS gpa_col,
    cgpa_col, reappear_col
FROM (
    SELECT sheet_id,
        min(col_idx) FILTER (regexp_matches(label, (SELECT id_header FROM sheet_rules))) AS id_col,
        min(col_idx) FILTER (label LIKE '%result%') AS result_col,
        coalesce(
            min(col_idx) FILTER (label LIKE '%cgpa%'),
            min(col_idx) FILTER (regexp_matches(label, (SELECT cgpa_header FROM sheet_rules)))
        ) AS cgpa_col,
        list(col_idx) FILTER (label LIKE '%gpa%') AS gpa_cols,
        coalesce(
            min(col_idx) FILTER (label LIKE '%no. of subjects reappear%'),
            min(col_idx) FILTER (label LIKE '%no of subjects reappear%'),
            min(col_idx) FILTER (label LIKE '%no.of subjects reappear%'),
            min(col_idx) FILTER (label LIKE '%subjects reappear%'),
            min(col_idx) FILTER (label LIKE '%arrears count%'),
            min(col_idx) FILTER (label LIKE '%no of arrears%'),
            min(col_idx) FILTER (label LIKE '%no. of arrears%')
        ) AS reappear_col
    FROM filled_cells
    WHERE row_idx = 1
    GROUP BY sheet_id
)
WHERE id_col IS NOT NULL
