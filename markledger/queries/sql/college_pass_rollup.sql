SELECT (3 - grouping(college_code) - grouping(programme) - grouping(intake_year))::INT AS level,
    college_code, programme, intake_year,
    count(*) AS students, sum(all_clear)::BIGINT AS all_clear_students,
    sum(total_subjects_attempted)::BIGINT AS attempts, sum(total_subjects_passed)::BIGINT AS passes,
    round_even(passes / nullif(attempts, 0) * 100 * 100, 0) / 100 AS pass_pct
FROM student_overall
LEFT JOIN cohorts USING (cohort_id)
GROUP BY ROLLUP (college_code, programme, intake_year)
HAVING students > 0
