SELECT cohort_id, 'Community by Gender' AS block, community AS label, count(*) AS students,
    count(*) FILTER (gender = 'Female') AS f, count(*) FILTER (gender = 'Male') AS m
FROM clean_biodata
GROUP BY ALL
UNION ALL
SELECT cohort_id, 'Community Totals', community, count(*), NULL, NULL
FROM clean_biodata
GROUP BY ALL
UNION ALL
SELECT cohort_id, 'Gender Totals', if(gender = 'Unknown', gender, gender[1]), count(*), NULL, NULL
FROM clean_biodata
GROUP BY ALL
