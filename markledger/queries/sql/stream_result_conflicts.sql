SELECT DISTINCT entry_id, cohort_id, register_no, semester, subject_code, grade
FROM entries e
JOIN declarations d USING (cohort_id, register_no, semester)
WHERE subject_code IS NOT NULL AND NOT pass_flag AND is_arrear = 'N' AND verdict = 'PASS'
    AND abs(epoch_us(e.received_at) - epoch_us(d.received_at)) <= 168 * 3600e6
