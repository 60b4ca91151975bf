-- The records of the saved CSV files, each file standing for one cohort.
SELECT export_id AS cohort_id, register_no, all_clear, cgpa,
    CASE
        WHEN lower(gender) IN ('m', 'male', 'boy', 'boys') THEN 'Male'
        WHEN lower(gender) IN ('f', 'female', 'girl', 'girls') THEN 'Female'
    END AS gender
FROM scan_overall_csv
WHERE register_no IS NOT NULL
