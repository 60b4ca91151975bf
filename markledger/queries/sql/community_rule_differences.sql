SELECT raw_community, fuzzy, "strict", count(*) AS biodata_rows,
    count(DISTINCT cohort_id) AS cohorts
FROM biodata_readings
WHERE raw_community IS NOT NULL AND fuzzy <> "strict"
GROUP BY ALL
