SELECT coalesce(college_code, 'Unknown') AS college_code,
    count(*) AS sheets,
    count(*) FILTER (
        layout IN ('unreadable', 'empty', 'rejected')
        OR layout = 'vertical' AND sheet_id NOT IN (SELECT sheet_id FROM catalogued_attempts)
    ) AS unusable_sheets,
    count(logged) AS flagged_sheets,
    coalesce(sum(logged), 0)::BIGINT AS issues,
    flagged_sheets / sheets AS flagged_share,
    rank() OVER (ORDER BY issues DESC) AS issue_rank
FROM classify_sheets
LEFT JOIN (SELECT sheet_id,
    count(*) AS logged FROM data_quality_report GROUP BY ALL) USING (sheet_id)
LEFT JOIN cohorts USING (cohort_id)
GROUP BY 1
