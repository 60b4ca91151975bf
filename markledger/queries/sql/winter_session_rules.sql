-- The patterns for colleges with roll numbers, where the CGPA may be headed with dots.
SELECT * REPLACE ('^c\.?g\.?p\.?a\b' AS cgpa_header) FROM roll_number_rules
