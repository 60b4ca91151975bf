-- The cells that hold a value, with their stripped and their normalised text.
SELECT sheet_id, row_idx, col_idx, cell_text, trim(cell_text, $padding) AS stripped,
    lower(regexp_replace(stripped, '$space+', ' ', 'g')) AS label
FROM sheet_cells
WHERE cell_text IS NOT NULL
