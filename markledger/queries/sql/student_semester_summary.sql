SELECT cohort_id, register_no, semester,
    count(subject_code) AS subjects_attempted, count(*) FILTER (pass_flag) AS subjects_passed,
    if(bool_or(is_arrear = 'Y'), 'Y', 'N') AS is_arrear_semester,
    arg_min(nullif(trim(gpa, $padding), ''), entry_order) AS gpa,
    arg_min(nullif(trim(cgpa, $padding), ''), entry_order) AS cgpa
FROM entries
GROUP BY ALL
