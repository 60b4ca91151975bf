SELECT cohort_id, register_no, all_clear,
    if(all_clear IS NULL, NULL, coalesce(owed.backlog, 0)) AS backlog,
    status AS declared_status,
    CASE
        WHEN all_clear IS NULL THEN 'no_marks'
        WHEN coalesce(status, 'Unknown') = 'Unknown' THEN 'undeclared'
        WHEN status = 'All Clear' AND owed.backlog > 0 THEN 'declared_clear_with_backlog'
        WHEN status = 'Reappear' AND all_clear = 1 THEN 'declared_reappear_never_failed'
        WHEN status = 'Reappear' AND owed.backlog IS NULL THEN 'cleared_since'
        ELSE 'consistent'
    END AS finding
FROM student_overall
LEFT JOIN stream_backlog_state owed USING (cohort_id, register_no)
FULL JOIN student_status USING (cohort_id, register_no)
