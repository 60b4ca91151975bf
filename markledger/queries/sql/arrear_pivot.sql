SELECT cohort_id, register_no,
    count(*) FILTER (semester = 1) AS arrear_sem_1, count(*) FILTER (semester = 2) AS arrear_sem_2,
    count(*) FILTER (semester = 3) AS arrear_sem_3, count(*) FILTER (semester = 4) AS arrear_sem_4,
    count(*) FILTER (semester = 5) AS arrear_sem_5, count(*) FILTER (semester = 6) AS arrear_sem_6,
    count(*) FILTER (semester = 7) AS arrear_sem_7, count(*) FILTER (semester = 8) AS arrear_sem_8,
    row_number() OVER (PARTITION BY cohort_id ORDER BY arrival) AS position
FROM (SELECT cohort_id, register_no, min(entry_order) AS arrival FROM entries GROUP BY ALL)
LEFT JOIN (SELECT * FROM enrolments WHERE NOT passed) USING (cohort_id, register_no)
GROUP BY cohort_id, register_no, arrival
