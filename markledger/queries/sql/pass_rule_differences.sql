SELECT spelling AS grade,
    CASE WHEN pass_flag THEN 'Pass' WHEN spelling IN ($failing) THEN 'Fail' END AS on_wide_sheet,
    if(points >= 5, 'Pass', 'Fail') AS on_student_sheet,
    count(*) AS entries
FROM (SELECT *, upper(trim(grade, $padding)) AS spelling FROM entries)
WHERE subject_code IS NOT NULL AND spelling <> ''
    AND on_wide_sheet IS DISTINCT FROM on_student_sheet
GROUP BY ALL
