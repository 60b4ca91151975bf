-- The sheets of the results workbooks that count, in input order. A file that does not open is one.
SELECT row_number() OVER (ORDER BY file_id, sheet_idx) AS sheet_id, file_id, file_path, cohort_id,
    sheet_idx, sheet_name, damaged
FROM latest_uploads
LEFT JOIN decoded_sheets USING (file_id)
WHERE kind = 'results'
