WITH sittings AS (
    SELECT cohort_id, subject_code, pass_flag AS passes, points,
        first_value(pass_flag) OVER so_far AS passed_at_first,
        first_value(points) OVER so_far AS first_points
    FROM entries
    WHERE subject_code IS NOT NULL
    WINDOW sitting AS (PARTITION BY cohort_id, register_no, semester, subject_code, exam_session),
        so_far AS (sitting ORDER BY published_at NULLS FIRST, entry_id)
    QUALIFY row_number() OVER so_far = count(*) OVER sitting
)
SELECT coalesce(college_code, 'Unknown') AS college_code, subject_code, count(*) AS sittings,
    count(*) FILTER (if(passes = passed_at_first, points > first_points, passes)) AS raised,
    count(*) FILTER (if(passes = passed_at_first, points < first_points, NOT passes)) AS lowered,
    count(*) FILTER (passes AND NOT passed_at_first) AS fail_to_pass,
    count(*) FILTER (passed_at_first AND NOT passes) AS pass_to_fail,
    round_even((raised + lowered) / count(*) * 100 * 100, 0) / 100 AS changed_pct
FROM sittings
LEFT JOIN cohorts USING (cohort_id)
GROUP BY 1, 2
