SELECT sheet_id, row_idx, cohort_id,
    regexp_replace(max(stripped) FILTER (col_idx = id_col), '\.0\z', '') AS register_no,
    nullif(upper(max(stripped) FILTER (col_idx = result_col)), '') AS raw_result
FROM result_sheets
JOIN resolve_columns_exact USING (sheet_id)
JOIN filled_cells USING (sheet_id)
WHERE read_error IS NULL AND row_idx > 1
GROUP BY sheet_id, row_idx, cohort_id
HAVING regexp_full_match(register_no, '[0-9]+')
