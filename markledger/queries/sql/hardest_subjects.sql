SELECT college_code,
    (row_number() OVER (
        PARTITION BY college_code ORDER BY pass_rate, attempts DESC, subject_code
    ))::INT AS place,
    subject_code, attempts, pass_rate, university_pass_rate
FROM (
    SELECT coalesce(college_code, 'Unknown') AS college_code, subject_code,
        count(*) AS attempts, count(*) FILTER (pass_flag) AS passes, passes / attempts AS pass_rate,
        sum(passes) OVER subject / sum(attempts) OVER subject AS university_pass_rate
    FROM entries
    LEFT JOIN cohorts USING (cohort_id)
    WHERE is_arrear = 'N' AND subject_code IS NOT NULL
    GROUP BY 1, 2
    WINDOW subject AS (PARTITION BY subject_code)
)
WHERE attempts >= 20
QUALIFY place <= 5
