SELECT sheet_id, col_idx,
    upper(regexp_extract(label, pattern, 1)) AS subject_code,
    try_cast(regexp_extract(label, pattern, 2) AS DOUBLE) AS credit
FROM (
    SELECT sheet_id, label, min(col_idx) AS col_idx,
        (SELECT subject_header FROM sheet_rules) AS pattern
    FROM filled_cells
    WHERE row_idx = 1
    GROUP BY sheet_id, cell_text, label
)
WHERE regexp_full_match(label, pattern)
