SELECT cohort_id, semester, subject_code,
    count(DISTINCT register_no) AS total, count(*) FILTER (pass_flag) AS passed,
    round_even(passed / total * 100 * 100, 0) / 100 AS pass_pct
FROM entries
GROUP BY cohort_id, semester, subject_code
