-- graded_students := exported_students
SELECT cohort_id AS export_id, * EXCLUDE (cohort_id) FROM class_performance
