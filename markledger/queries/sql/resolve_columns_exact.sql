SELECT sheet_id, coalesce(exact_id, fallback) AS id_col,
    coalesce(exact_result, fallback) AS result_col
FROM (
    SELECT sheet_id,
        min(col_idx) FILTER (label LIKE '%register%' AND label LIKE '%number%') AS fallback,
        min(col_idx) FILTER (upper(stripped) = 'REGISTER NUMBER') AS exact_id,
        min(col_idx) FILTER (upper(stripped) = 'RESULT') AS exact_result
    FROM filled_cells
    WHERE row_idx = 1
    GROUP BY sheet_id
)
WHERE fallback IS NOT NULL
