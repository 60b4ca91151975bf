-- result_sheets := uploaded_sheets
-- sheet_cells := uploaded_cells
-- biodata := uploaded_biodata
-- catalogued_attempts := cohort_catalogued_attempts
SELECT cohort_id, file_id, sheet_idx, m.* EXCLUDE (cohort_id, sheet_id)
FROM build_master_attempts m
JOIN uploaded_sheets USING (cohort_id, sheet_id)
WHERE cohort_id NOT IN (SELECT cohort_id FROM validate_biodata_headers WHERE status = 'rejected')
