SELECT cohort_id, register_no,
    CASE
        WHEN b.n IS NULL THEN 'no_biodata' WHEN m.n IS NULL THEN 'no_marks' ELSE 'repeated'
    END AS problem,
    coalesce(m.n, 0) AS entries, coalesce(b.n, 0) AS biodata_rows
FROM (SELECT cohort_id, register_no, count(*) AS n FROM mark_entries GROUP BY ALL) m
FULL JOIN (
    SELECT cohort_id, register_no, count(*) AS n
    FROM biodata_readings
    WHERE register_no <> '' AND cohort_id IN (SELECT cohort_id FROM mark_entries)
    GROUP BY ALL
) b USING (cohort_id, register_no)
WHERE m.n IS NULL OR b.n IS DISTINCT FROM 1
