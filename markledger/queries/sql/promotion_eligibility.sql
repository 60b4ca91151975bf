SELECT * EXCLUDE (barred_by), barred_by = '' AS eligible, barred_by
FROM (
    SELECT cohort_id, register_no,
        coalesce(sum(credit) FILTER (credit > 0), 0) AS credits_attempted,
        coalesce(sum(credit) FILTER (credit > 0 AND passed), 0) AS credits_earned,
        count(*) FILTER (NOT passed) AS backlog,
        round_even(credits_earned / nullif(credits_attempted, 0) * 100 * 100, 0) / 100
            AS earned_pct,
        concat_ws(', ', if(backlog > 6, 'backlog', NULL), if(earned_pct < 50, 'credits', NULL))
            AS barred_by
    FROM enrolments
    LEFT JOIN clean_subject_catalog USING (subject_code)
    GROUP BY cohort_id, register_no
)
