-- The cells on the first sheet of the uploads that count.
SELECT file_id, cohort_id, kind, row_idx, col_idx, trim(cell_text, $padding) AS stripped,
    if(row_idx = 1, lower(regexp_replace(stripped, '$space+', ' ', 'g')), NULL) AS header
FROM latest_uploads
JOIN decoded_cells USING (file_id)
WHERE sheet_idx = 1
