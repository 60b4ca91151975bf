-- The results on the sheets of cohorts with readable biodata, in the shape of declared_results.
SELECT cohort_id, register_no, NULL AS semester, raw_result, NULL AS received_at
FROM load_declared_results
WHERE cohort_id IN (
    SELECT cohort_id
    FROM latest_uploads
    JOIN decoded_sheets USING (file_id)
    WHERE kind = 'biodata' AND sheet_idx > 0
)
