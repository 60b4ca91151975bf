SELECT cohort_id, register_no, semester, subject_code, exam_session, count(*) AS entries,
    min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id,
    CASE
        WHEN count(DISTINCT pass_flag) > 1 THEN 'outcome_changed'
        WHEN count(DISTINCT upper(trim(coalesce(grade, ''), $padding))) > 1 THEN 'grade_changed'
        ELSE 'resent'
    END AS finding
FROM entries
WHERE subject_code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
