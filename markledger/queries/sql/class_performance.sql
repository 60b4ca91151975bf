SELECT cohort_id, position, category,
    count(DISTINCT register_no) FILTER (member AND gender = 'Male') AS boys,
    count(DISTINCT register_no) FILTER (member AND gender = 'Female') AS girls,
    count(DISTINCT register_no) FILTER (member) AS total
FROM (
    SELECT *, all_clear IS NOT DISTINCT FROM 1 AS clear,
        unnest([1, 2, 3, 4, 5]) AS position,
        unnest([
            'Appeared', 'Passed with First Class', 'Passed with Second Class', 'Total Passed',
            'Yet to Pass'
        ]) AS category,
        unnest([true, clear AND cgpa >= 7, clear AND cgpa < 7, clear, NOT clear]) AS member
    FROM graded_students
)
GROUP BY ALL
