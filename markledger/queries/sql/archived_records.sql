-- The records of the saved CSV files that have an id, in the shape of the biodata table.
SELECT row_number() OVER (ORDER BY saved_at, export_id, record_no) AS bio_id, cohort_id, r.*
FROM scan_overall_csv r
JOIN overall_exports USING (export_id)
WHERE register_no IS NOT NULL
