SELECT entry_id, cohort_id, register_no, semester, subject_code, subject_name,
    k.credit AS catalog_credit, catalog_semester,
    if(subject_code IS NULL, NULL, points) AS grade_point, pass_flag,
    if(is_arrear = 'N' AND semester = coalesce(current_semester, 8), 'Y', 'N')
        AS is_current_semester,
    if(cohort_id IN (SELECT cohort_id FROM clean_biodata), gender, 'Unknown') AS gender,
    if(cohort_id IN (SELECT cohort_id FROM clean_biodata), community, 'Unknown') AS community
FROM entries
LEFT JOIN clean_subject_catalog k USING (subject_code)
LEFT JOIN clean_biodata USING (cohort_id, register_no)
LEFT JOIN cohort_semesters USING (cohort_id)
