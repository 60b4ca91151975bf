SELECT sheet_id, cohort_id,
    CASE
        WHEN read_error IS NOT NULL THEN 'unreadable'
        WHEN sheet_id NOT IN (SELECT sheet_id FROM filled_cells WHERE row_idx > 1) THEN 'empty'
        WHEN id_col IS NULL THEN 'vertical'
        WHEN ids IS NULL THEN 'rejected'
        WHEN sheet_id NOT IN (SELECT sheet_id FROM detect_subject_columns) THEN 'summary_only'
        ELSE 'wide'
    END AS layout,
    id_col,
    coalesce(ids, 0) AS valid_rows,
    coalesce(
        try_cast(regexp_extract(lower(sheet_name), '\bsem(?:ester)?$space*([0-9]+)\b', 1) AS INT),
        -1
    ) AS semester,
    if(regexp_matches(lower(sheet_name), (SELECT resit_name FROM sheet_rules)), 'Y', 'N')
        AS is_arrear
FROM result_sheets
LEFT JOIN resolve_columns USING (sheet_id)
LEFT JOIN (SELECT sheet_id, count(*) AS ids FROM valid_ids GROUP BY sheet_id) USING (sheet_id)
