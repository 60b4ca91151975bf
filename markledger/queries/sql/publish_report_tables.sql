SELECT cohort_id, table_name, count(r.place) AS row_count
FROM (
    SELECT DISTINCT cohort_id, unnest(generate_series(1, 10)) AS place,
        unnest([
            'master_results', 'analytics_subject_outcomes', 'analytics_student_summary',
            'analytics_student_overall', 'class_performance_summary', 'analytics_gender_community',
            'analytics_semester_overview', 'analytics_student_arrear_counts', 'all_clear_registers',
            'data_quality_report'
        ]) AS table_name
    FROM result_sheets
)
LEFT JOIN published_records r USING (cohort_id, place)
GROUP BY ALL
