-- The declared results with cleaned ids and verdicts.
SELECT cohort_id, regexp_replace(upper(trim(register_no, $padding)), '\.0\z', '') AS register_no,
    semester, upper(trim(raw_result, $padding)) AS verdict, received_at
FROM declared_results
