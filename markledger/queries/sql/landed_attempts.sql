-- The master rows of the landed sheets, in the shape of the feed's entries.
SELECT * EXCLUDE (gender, community),
    row_number() OVER (ORDER BY sheet_id, row_idx, col_idx) AS entry_order
FROM build_master_attempts
