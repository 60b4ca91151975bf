SELECT cohort_id, register_no, all_clear, cgpa,
    CASE
        WHEN all_clear = 0 THEN 'Yet to Pass'
        WHEN cgpa >= 7 THEN 'Passed with First Class'
        WHEN cgpa < 7 THEN 'Passed with Second Class'
        ELSE 'Total Passed'
    END AS category
FROM graded_students
