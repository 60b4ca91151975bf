SELECT cohort_id, register_no, cgpa, if(cgpa >= 7, 'First Class', 'Second Class') AS degree_class,
    rank() OVER (PARTITION BY cohort_id ORDER BY cgpa DESC) AS cohort_rank,
    rank() OVER (ORDER BY cgpa DESC) AS overall_rank
FROM graded_students
WHERE all_clear = 1 AND cgpa BETWEEN 0 AND 10
