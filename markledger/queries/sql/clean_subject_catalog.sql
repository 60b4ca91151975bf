SELECT upper(trim(subject_code, $padding)) AS subject_code,
    nullif(trim(subject_name, $padding), '') AS subject_name,
    if(regexp_full_match(c, $decimal) AND isfinite(try_cast(c AS DOUBLE)), c::DOUBLE, NULL)
        AS credit,
    if(regexp_full_match(s, $decimal), try_cast(trunc(s::DOUBLE) AS INT), NULL) AS catalog_semester
FROM (
    SELECT *, trim(credit, $padding) AS c, trim(semester, $padding) AS s
    FROM subject_catalog
    WHERE trim(subject_code, $padding) <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY upper(trim(subject_code, $padding)))
)
