-- Each subject that a student attempted in a known semester, and whether it was ever passed.
SELECT cohort_id, register_no, semester, subject_code, bool_or(pass_flag) AS passed
FROM entries
WHERE subject_code IS NOT NULL AND semester IS NOT NULL
GROUP BY ALL
