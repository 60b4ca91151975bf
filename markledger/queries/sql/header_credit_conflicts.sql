SELECT h.subject_code, k.subject_code IS NOT NULL AS in_catalog, k.credit AS catalog_credit,
    count(*) AS header_columns,
    count(*) FILTER ((h.credit = k.credit) IS NOT TRUE) AS conflicting_columns,
    min(h.credit) AS min_header_credit, max(h.credit) AS max_header_credit
FROM detect_subject_columns h
LEFT JOIN clean_subject_catalog k ON k.subject_code = h.subject_code
GROUP BY ALL
HAVING conflicting_columns > 0
