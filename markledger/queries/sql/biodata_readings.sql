-- Every biodata row with its gender, and its community under the fuzzy and the strict rule.
SELECT bio_id, cohort_id, trim(register_no, $padding) AS register_no, community AS raw_community,
    CASE
        WHEN lower(trim(gender, $padding)) IN ('m', 'male', 'boy', 'boys') THEN 'Male'
        WHEN lower(trim(gender, $padding)) IN ('f', 'female', 'girl', 'girls') THEN 'Female'
        ELSE 'Unknown'
    END AS gender,
    CASE
        WHEN squeezed = '' THEN 'Unknown'
        WHEN squeezed IN ('MBC', 'SCA') THEN squeezed
        WHEN squeezed LIKE '%OBC%' THEN 'OBC'
        WHEN squeezed LIKE '%BC%' THEN 'BC'
        WHEN squeezed LIKE '%SC%' THEN 'SC'
        WHEN squeezed LIKE '%ST%' THEN 'ST'
        WHEN squeezed LIKE '%OC%' THEN 'OC'
        WHEN squeezed LIKE '%OTH%' THEN 'Others'
        ELSE squeezed
    END AS fuzzy,
    CASE replace(typed, '.', '')
        WHEN '' THEN 'Unknown'
        WHEN 'OTHERS' THEN 'Others'
        WHEN 'GENERAL' THEN 'OC'
        ELSE replace(typed, '.', '')
    END AS "strict"
FROM (
    SELECT *, upper(trim(coalesce(community, ''), $padding)) AS typed,
        replace(regexp_replace(typed, '$space+', ' ', 'g'), '.', '') AS squeezed
    FROM biodata
)
