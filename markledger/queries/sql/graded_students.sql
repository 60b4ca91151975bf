-- Each student's standing, with the CGPA as a number.
SELECT cohort_id, register_no, gender, all_clear,
    if(regexp_full_match(cgpa, $decimal), try_cast(cgpa AS DOUBLE), NULL) AS cgpa
FROM student_overall
