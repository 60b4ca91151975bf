WITH axes AS (
    SELECT cohort_id,
        coalesce(list_count(semester_numbers), 0) > 0 AS configured,
        greatest(
            if(total_semesters > 0, total_semesters, coalesce(nullif(current_semester, 0), 8)),
            highest
        ) AS reach,
        if(configured, list_distinct(semester_numbers),
            generate_series(1, if(reach < 1, 8, reach))) AS axis
    FROM (SELECT cohort_id, coalesce(max(semester), 0) AS highest FROM mark_entries GROUP BY ALL)
    LEFT JOIN cohorts USING (cohort_id)
)
SELECT cohort_id, configured, list_min(axis)::INT AS first_semester,
    list_max(axis)::INT AS last_semester, len(axis)::INT AS semester_count,
    count(*) FILTER (list_contains(axis, semester) IS NOT TRUE) AS entries_off_axis
FROM mark_entries
JOIN axes USING (cohort_id)
GROUP BY ALL
