WITH enrolled AS (
    SELECT cohort_id, register_no, semester, bool_and(pass_flag) AS spotless,
        bool_or(pass_flag) AS cleared
    FROM entries
    WHERE subject_code IS NOT NULL AND semester >= 1
    GROUP BY cohort_id, register_no, semester, subject_code
),
standing AS (
    SELECT cohort_id, register_no, here.semester,
        min(e.semester) = here.semester AS joins, max(e.semester) = here.semester AS leaves,
        bool_and(spotless) FILTER (e.semester <= here.semester) AS spotless,
        bool_and(cleared) FILTER (e.semester <= here.semester) AS cleared
    FROM (SELECT DISTINCT cohort_id, register_no, semester FROM enrolled) here
    JOIN enrolled e USING (cohort_id, register_no)
    GROUP BY cohort_id, register_no, here.semester
)
SELECT *, (never_failed + recovered) / admitted AS success_rate
FROM (
    SELECT cohort_id, semester, count(*) AS students, count(*) FILTER (joins) AS joiners,
        if(semester < max(semester) OVER (PARTITION BY cohort_id), count(*) FILTER (leaves), NULL)
            AS leavers,
        (sum(count(*) FILTER (joins)) OVER (PARTITION BY cohort_id ORDER BY semester))::BIGINT
            AS admitted,
        count(*) FILTER (spotless) AS never_failed,
        count(*) FILTER (cleared AND NOT spotless) AS recovered,
        count(*) FILTER (NOT cleared) AS in_arrears
    FROM standing
    GROUP BY cohort_id, semester
)
