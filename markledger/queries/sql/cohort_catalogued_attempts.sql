-- The attempts on single-student sheets, with what their cohort's own catalog says of the subject.
SELECT v.*, k.subject_name, k.credit, k.catalog_semester, k.subject_code IS NOT NULL AS listed
FROM vertical_rows v
LEFT JOIN load_subject_catalog k ON k.cohort_id = v.cohort_id AND k.subject_code = v.subject_code
WHERE verdict = 'attempt'
