WITH failures AS (
    SELECT cohort_id, register_no, subject_code,
        count(*) OVER (PARTITION BY subject_code) AS students
    FROM entries
    WHERE subject_code IS NOT NULL AND NOT pass_flag
    GROUP BY cohort_id, register_no, subject_code
)
SELECT a.subject_code AS subject_a, b.subject_code AS subject_b, count(*) AS failed_both,
    a.students AS failed_a, b.students AS failed_b,
    failed_both / (failed_a + failed_b - failed_both) AS overlap
FROM failures a
JOIN failures b USING (cohort_id, register_no)
WHERE a.subject_code < b.subject_code
GROUP BY subject_a, subject_b, failed_a, failed_b
