-- The marks feed, judged by the list of passing grades and by the points scale.
SELECT *, entry_id AS entry_order,
    subject_code IS NOT NULL AND coalesce(upper(trim(grade, $padding)) IN ($passing), false)
        AS pass_flag,
    CASE upper(regexp_replace(grade, '$space', '', 'g')) $points END AS points
FROM mark_entries
