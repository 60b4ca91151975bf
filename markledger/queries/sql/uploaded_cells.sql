-- The cells of the results workbooks that count, in the shape of the sheet_cells table.
SELECT sheet_id, row_idx, col_idx, cell_text
FROM uploaded_sheets
JOIN decoded_cells USING (file_id, sheet_idx)
