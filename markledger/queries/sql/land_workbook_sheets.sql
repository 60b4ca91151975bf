-- result_sheets := landed_uploads
-- sheet_cells := uploaded_cells
SELECT * FROM classify_sheets
