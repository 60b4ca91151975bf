-- biodata := archived_records
SELECT b.cohort_id, b.register_no, total_subjects_attempted, total_subjects_passed,
    arrear_subjects_attempted, current_semester_attempts, b.gender, b.community,
    gpa::VARCHAR AS gpa, cgpa::VARCHAR AS cgpa, coalesce(all_clear = 1, false)::INT AS all_clear
FROM upsert_biodata b
JOIN archived_records USING (bio_id)
