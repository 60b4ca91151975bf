SELECT subject_code, min(listed) AS suggestion, min(edits)::INT AS distance,
    count(listed) AS candidates
FROM (
    SELECT g.subject_code, k.subject_code AS listed,
        levenshtein(g.subject_code, k.subject_code) AS edits
    FROM catalog_gaps g
    LEFT JOIN clean_subject_catalog k ON levenshtein(g.subject_code, k.subject_code) <= 2
    WHERE gap = 'missing_subject'
    QUALIFY rank() OVER (PARTITION BY g.subject_code ORDER BY edits) = 1
)
GROUP BY subject_code
