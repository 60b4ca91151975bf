SELECT cohort_id, register_no,
    CASE
        WHEN bool_or(verdict IN ('REAPPEAR', 'ABSENT')) THEN 'Reappear'
        WHEN bool_or(verdict = 'PASS') THEN 'All Clear'
        ELSE 'Unknown'
    END AS status
FROM declarations
WHERE regexp_full_match(register_no, '[0-9]+')
GROUP BY ALL
