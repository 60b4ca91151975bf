SELECT subject_code, count(*) AS failed_first, count(first_pass) AS cleared,
    failed_first - cleared AS outstanding, avg(first_pass) AS mean_attempts
FROM (
    SELECT subject_code,
        list_position(list(pass_flag ORDER BY published_at NULLS LAST, entry_id), true)
            AS first_pass
    FROM entries
    WHERE subject_code IS NOT NULL AND semester IS NOT NULL
    GROUP BY cohort_id, register_no, semester, subject_code
)
WHERE first_pass IS DISTINCT FROM 1
GROUP BY subject_code
