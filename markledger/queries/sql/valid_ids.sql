-- The cells under an id header that hold a valid register number.
SELECT c.sheet_id, c.row_idx, c.stripped AS register_no
FROM filled_cells c
JOIN resolve_columns r ON r.sheet_id = c.sheet_id AND r.id_col = c.col_idx
WHERE c.row_idx > 1 AND regexp_full_match(c.stripped, (SELECT id_value FROM sheet_rules))
