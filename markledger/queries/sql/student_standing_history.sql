WITH dated AS (
    SELECT cohort_id, register_no, semester, subject_code, pass_flag,
        make_timestamp(epoch_us(published_at))::DATE AS published_on
    FROM entries
    WHERE subject_code IS NOT NULL AND published_at IS NOT NULL
),
daily AS (
    SELECT cohort_id, register_no, valid_from, bool_and(spotless)::INT AS all_clear,
        count(semester) FILTER (NOT cleared) AS backlog
    FROM (
        SELECT cohort_id, register_no, valid_from, semester, subject_code,
            bool_and(pass_flag) AS spotless, bool_or(pass_flag) AS cleared
        FROM (SELECT DISTINCT cohort_id, register_no, published_on AS valid_from FROM dated)
        JOIN dated USING (cohort_id, register_no)
        WHERE published_on <= valid_from
        GROUP BY ALL
    )
    GROUP BY ALL
),
turning_points AS (
    SELECT *
    FROM daily
    QUALIFY [all_clear, backlog] IS DISTINCT FROM (
        lag([all_clear, backlog]) OVER (PARTITION BY cohort_id, register_no ORDER BY valid_from)
    )
)
SELECT cohort_id, register_no, valid_from,
    lead(valid_from) OVER (PARTITION BY cohort_id, register_no ORDER BY valid_from) AS valid_to,
    all_clear, backlog
FROM turning_points
