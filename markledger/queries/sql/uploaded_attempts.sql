-- The master rows of the uploaded workbooks, in the shape of the feed's entries.
SELECT * EXCLUDE (gender, community),
    row_number() OVER (ORDER BY file_id, sheet_idx, row_idx, col_idx) AS entry_order
FROM run_workbook_consolidation
