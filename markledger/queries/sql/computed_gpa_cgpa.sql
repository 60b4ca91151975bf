WITH semesters AS (
    SELECT cohort_id, register_no, semester, sum(credit) AS credits, sum(credit * best) AS weighted
    FROM (
        SELECT cohort_id, register_no, semester, subject_code, max(points) AS best
        FROM entries
        WHERE semester >= 1 AND points >= 5
        GROUP BY ALL
    )
    JOIN clean_subject_catalog USING (subject_code)
    WHERE credit > 0
    GROUP BY ALL
)
SELECT cohort_id, register_no, semester, credits,
    round_even(weighted / credits * 100, 0) / 100 AS gpa,
    sum(credits) OVER so_far AS cumulative_credits,
    round_even(sum(weighted) OVER so_far / cumulative_credits * 100, 0) / 100 AS cgpa
FROM semesters
WINDOW so_far AS (PARTITION BY cohort_id, register_no ORDER BY semester)
