-- The sheets of the results workbooks that count, in the shape of the result_sheets table.
SELECT sheet_id, file_id, sheet_idx, cohort_id,
    sheet_name, if(damaged, 'damaged', NULL) AS read_error
FROM numbered_uploads
WHERE sheet_idx IS NOT NULL
