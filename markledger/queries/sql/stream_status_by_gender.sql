SELECT cohort_id, status, coalesce(gender, 'Unknown') AS gender, count(*) AS students
FROM student_status
LEFT JOIN clean_biodata USING (cohort_id, register_no)
GROUP BY ALL
