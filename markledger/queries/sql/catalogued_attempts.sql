-- The attempts on single-student sheets, with what the catalog says of their subject.
SELECT v.*, k.subject_name, k.credit, k.catalog_semester, k.subject_code IS NOT NULL AS listed
FROM vertical_rows v
LEFT JOIN clean_subject_catalog k ON k.subject_code = v.subject_code
WHERE verdict = 'attempt'
