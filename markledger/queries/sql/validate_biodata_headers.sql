WITH headed AS (
    SELECT file_id,
        coalesce(
            min(col_idx) FILTER (header LIKE '%register number%'),
            min(col_idx) FILTER (header LIKE '%register no%'),
            min(col_idx) FILTER (header LIKE '%reg no%'),
            min(col_idx) FILTER (header LIKE 'reg%')
        ) AS register_col,
        coalesce(
            min(col_idx) FILTER (header LIKE '%gender%'), min(col_idx) FILTER (header LIKE '%sex%')
        ) AS gender_col,
        coalesce(
            min(col_idx) FILTER (header LIKE '%community%'),
            min(col_idx) FILTER (header LIKE '%category%'),
            min(col_idx) FILTER (header LIKE '%caste%')
        ) AS community_col,
        concat_ws(
            ', ',
            if(register_col IS NULL, 'register', NULL),
            if(gender_col IS NULL, 'gender', NULL),
            if(community_col IS NULL, 'community', NULL)
        ) AS missing
    FROM first_sheet_cells
    GROUP BY file_id
    HAVING max(row_idx) > 1
)
SELECT file_id, cohort_id,
    CASE
        WHEN damaged THEN 'unreadable'
        WHEN missing IS NULL THEN 'empty'
        WHEN missing <> '' THEN 'rejected'
        ELSE 'ok'
    END AS status,
    register_col, gender_col, community_col, nullif(missing, '') AS missing_roles
FROM latest_uploads
JOIN decoded_sheets USING (file_id)
LEFT JOIN headed USING (file_id)
WHERE kind = 'biodata' AND sheet_idx <= 1
