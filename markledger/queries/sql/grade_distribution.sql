SELECT subject_code, exam_session, count(*) AS attempts,
    count(*) FILTER (points = 10) AS grade_o, count(*) FILTER (points = 9) AS grade_a_plus,
    count(*) FILTER (points = 8) AS grade_a, count(*) FILTER (points = 7) AS grade_b_plus,
    count(*) FILTER (points = 6) AS grade_b, count(*) FILTER (points = 5) AS grade_c,
    count(*) FILTER (points = 0) AS grade_other,
    avg(points) AS mean_points, median(points) AS median_points
FROM entries
WHERE subject_code IS NOT NULL
GROUP BY ALL
