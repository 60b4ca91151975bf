-- Each student's regular semesters, with the first printed GPA and the one that the grades give.
SELECT cohort_id, register_no, semester,
    arg_min(nullif(trim(gpa, $padding), ''), entry_id) AS printed,
    sum(credit * points) FILTER (counts) / sum(credit) FILTER (counts) AS earned
FROM (
    SELECT *, subject_code IS NOT NULL AND isfinite(credit) AND credit > 0 AND points >= 5 AS counts
    FROM entries
    WHERE is_arrear = 'N' AND semester >= 1
)
GROUP BY ALL
