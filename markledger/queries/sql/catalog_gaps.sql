SELECT subject_code, if(listed, 'missing_credit', 'missing_subject') AS gap,
    count(*) AS attempts, count(DISTINCT sheet_id) AS sheets, count(DISTINCT cohort_id) AS cohorts
FROM catalogued_attempts
WHERE credit IS NULL
GROUP BY ALL
