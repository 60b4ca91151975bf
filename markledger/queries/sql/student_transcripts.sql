SELECT cohort_id, register_no, count(*) AS subjects,
    string_agg(
        concat_ws(':', semester, subject_code, mark), '; ' ORDER BY semester, subject_code
    ) AS transcript
FROM (
    SELECT *, coalesce(nullif(upper(regexp_replace(grade, '$space', '', 'g')), ''), '?') AS mark
    FROM mark_entries
    WHERE subject_code IS NOT NULL AND semester >= 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cohort_id, register_no, semester, subject_code
        ORDER BY published_at DESC NULLS LAST, entry_id DESC
    )
)
GROUP BY ALL
