-- The first three columns of the biodata workbooks, in the shape of the biodata table.
SELECT [file_id, row_idx] AS bio_id, cohort_id,
    max(stripped) FILTER (col_idx = 1) AS register_no,
    max(stripped) FILTER (col_idx = 2) AS gender,
    max(stripped) FILTER (col_idx = 3) AS community
FROM first_sheet_cells
WHERE kind = 'biodata' AND row_idx > 1 AND col_idx <= 3
GROUP BY ALL
