-- entries := landed_attempts
-- One row per record of each published table, with the table's place in the list.
SELECT cohort_id, 1 AS place FROM build_master_attempts
UNION ALL SELECT cohort_id, 2 FROM subject_outcomes
UNION ALL SELECT cohort_id, 3 FROM student_semester_summary
UNION ALL SELECT cohort_id, 4 FROM student_overall
UNION ALL SELECT cohort_id, 5 FROM class_performance
UNION ALL SELECT cohort_id, 6 FROM gender_community
UNION ALL SELECT cohort_id, 7 FROM semester_overview
UNION ALL SELECT cohort_id, 8 FROM arrear_pivot
UNION ALL SELECT cohort_id, 9 FROM all_clear_registers
UNION ALL SELECT cohort_id, 10 FROM data_quality_report
