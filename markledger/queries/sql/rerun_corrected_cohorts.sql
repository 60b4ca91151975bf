SELECT cohort_id, register_no, count(subject_code) AS total_subjects_attempted,
    count(*) FILTER (pass_flag) AS total_subjects_passed,
    (total_subjects_attempted > 0 AND total_subjects_attempted = total_subjects_passed)::INT
        AS all_clear
FROM run_workbook_consolidation
GROUP BY cohort_id, register_no
