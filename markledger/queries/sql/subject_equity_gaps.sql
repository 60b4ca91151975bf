SELECT subject_code, dimension, group_name, attempts, passes / attempts AS pass_rate,
    (sum(passes) OVER everyone - passes) / nullif(sum(attempts) OVER everyone - attempts, 0)
        AS rest_pass_rate
FROM (
    SELECT subject_code, dimension, coalesce(label, 'Unknown') AS group_name,
        count(*) AS attempts, count(*) FILTER (pass_flag) AS passes
    FROM (
        SELECT subject_code, pass_flag,
            unnest(['gender', 'community']) AS dimension, unnest([gender, community]) AS label
        FROM entries
        LEFT JOIN clean_biodata USING (cohort_id, register_no)
        WHERE is_arrear = 'N' AND subject_code IS NOT NULL
    )
    GROUP BY ALL
)
WINDOW everyone AS (PARTITION BY subject_code, dimension)
