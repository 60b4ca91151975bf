SELECT sheet_id, row_idx, verdict,
    CASE verdict
        WHEN 'bad_semester' THEN 'Unrecognised semester value ''' || a || ''''
        WHEN 'missing_code' THEN 'Missing subject code'
        WHEN 'missing_grade' THEN 'Missing grade for subject ' || subject_code
    END || ' at row ' || row_idx AS issue
FROM vertical_rows
