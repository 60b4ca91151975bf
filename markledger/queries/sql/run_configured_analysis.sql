-- sheet_rules := winter_session_rules
-- entries := landed_attempts
SELECT s.*, coalesce(issues, 0) AS cohort_issues
FROM student_overall s
LEFT JOIN (SELECT cohort_id, count(*) AS issues FROM data_quality_report GROUP BY ALL)
    USING (cohort_id)
