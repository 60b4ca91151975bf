WITH served AS (
    SELECT cohort_id, sum(arrear_count)::BIGINT AS owed,
        'register_no,arrear_sem_'
            || array_to_string(list_sort(list(DISTINCT semester)), ',arrear_sem_')
            AS arrear_header
    FROM publish_backlog_sheets
    GROUP BY cohort_id
),
tables(place, table_name, tab) AS (
    VALUES (1, 'master_results', 'master_long'),
        (2, 'analytics_subject_outcomes', 'subject_outcomes'),
        (3, 'analytics_student_summary', 'student_summary'),
        (4, 'analytics_student_overall', 'student_overall'),
        (5, 'class_performance_summary', 'class_performance_summary'),
        (6, 'analytics_gender_community', 'gender_community'),
        (7, 'analytics_semester_overview', 'semester_overview'),
        (8, 'analytics_student_arrear_counts', 'arrear_counts_by_semester'),
        (9, 'all_clear_registers', 'all_clear_registers'),
        (10, 'data_quality_report', NULL)
),
contents AS (
    SELECT place, table_name || '.csv' AS file_name, NULL AS sheet_name FROM tables
    UNION ALL SELECT place, 'master_results.xlsx', tab FROM tables WHERE tab IS NOT NULL
    UNION ALL SELECT 5, 'class_performance_summary.xlsx', 'Sheet1'
),
sizes AS (
    SELECT cohort_id, place, sum(records)::BIGINT AS n
    FROM (
        SELECT cohort_id, place, 1 AS records FROM published_records
        UNION ALL
        -- A file that does not open has one issue, where a sheet that does not has two.
        SELECT cohort_id, 10, -1
        FROM latest_uploads
        JOIN decoded_sheets USING (file_id)
        WHERE kind = 'results' AND sheet_idx = 0
    )
    GROUP BY ALL
)
SELECT cohort_id, file_name, sheet_name, coalesce(n, 0) AS data_rows,
    CASE place WHEN 5 THEN 'Category,Boys,Girls,Total' WHEN 8 THEN arrear_header END AS header,
    if(place = 8, owed, NULL) AS arrears
FROM (SELECT * FROM served, contents)
LEFT JOIN sizes USING (cohort_id, place)
