-- result_sheets := uploaded_sheets
-- sheet_cells := uploaded_cells
-- declared_results := uploaded_declarations
-- biodata := positional_biodata
SELECT * FROM status_summary
