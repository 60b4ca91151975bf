WITH arrears AS (
    SELECT cohort_id,
        min(published_at) FILTER (NOT pass_flag) AS opened_at,
        min(published_at) FILTER (pass_flag) AS cleared_at
    FROM entries
    WHERE subject_code IS NOT NULL AND semester IS NOT NULL
    GROUP BY cohort_id, register_no, semester, subject_code
    HAVING opened_at IS NOT NULL AND (cleared_at <= opened_at) IS NOT TRUE
), months AS (
    SELECT cohort_id, date_trunc('month', make_timestamp(epoch_us(moment)))::DATE AS month_start,
        count(*) FILTER (opens) AS opened, count(*) FILTER (NOT opens) AS cleared
    FROM (
        SELECT cohort_id, unnest([opened_at, cleared_at]) AS moment, unnest([true, false]) AS opens
        FROM arrears
    )
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(opened - cleared) OVER (PARTITION BY cohort_id ORDER BY month_start))::BIGINT
        AS outstanding
FROM months
