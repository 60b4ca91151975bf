-- The result_sheets table that landing the results workbooks gives.
SELECT sheet_id, cohort_id, coalesce(sheet_name, file_path) AS sheet_name,
    if(damaged IS NOT FALSE, 'damaged', NULL) AS read_error
FROM numbered_uploads
