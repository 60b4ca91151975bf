SELECT sheet_id, row_idx, cohort_id, raw_id,
    CASE
        WHEN id IN ($blanks) THEN 'blank'
        WHEN id LIKE '%SEMESTER%' OR id LIKE 'REG%' THEN 'label'
        WHEN regexp_full_match(id, '[0-9]{6,}\.0') THEN 'float_suffix'
        WHEN regexp_full_match(id, '[0-9]+') THEN 'too_short'
        ELSE 'malformed'
    END AS reason
FROM (
    SELECT sheet_id, row_idx, cohort_id, max(cell_text) FILTER (col_idx = id_col) AS raw_id,
        upper(coalesce(trim(raw_id, $padding), '')) AS id
    FROM classify_sheets
    JOIN filled_cells USING (sheet_id)
    WHERE layout IN ('wide', 'summary_only', 'rejected') AND row_idx > 1
    GROUP BY sheet_id, row_idx, cohort_id
)
WHERE NOT regexp_full_match(id, '[0-9]{6,}')
