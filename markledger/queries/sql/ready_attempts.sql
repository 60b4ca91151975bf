-- The master rows of the cohorts that have all three workbooks, in the shape of the feed's entries.
SELECT * EXCLUDE (gender, community),
    row_number() OVER (ORDER BY file_id, sheet_idx, row_idx, col_idx) AS entry_order
FROM run_workbook_consolidation
WHERE cohort_id IN (SELECT cohort_id FROM check_required_inputs WHERE ready)
