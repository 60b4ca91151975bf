SELECT cohort_id, register_no, count(*) AS backlog, min(semester) AS oldest_semester
FROM enrolments
WHERE NOT passed
GROUP BY ALL
