-- The rows of the accepted biodata workbooks, in the shape of the biodata table.
SELECT [file_id, row_idx] AS bio_id, cohort_id,
    max(stripped) FILTER (col_idx = register_col) AS register_no,
    max(stripped) FILTER (col_idx = gender_col) AS gender,
    max(stripped) FILTER (col_idx = community_col) AS community
FROM validate_biodata_headers
JOIN first_sheet_cells USING (file_id, cohort_id)
WHERE status = 'ok' AND row_idx > 1
GROUP BY ALL
