SELECT s.*, coalesce(b.gender, 'Unknown') AS gender, coalesce(b."strict", 'Unknown') AS community,
    count(*) AS counted
FROM student_status s
LEFT JOIN biodata_readings b
    ON b.cohort_id = s.cohort_id AND regexp_replace(b.register_no, '\.0\z', '') = s.register_no
GROUP BY ALL
