-- sheet_rules := roll_number_rules
SELECT * EXCLUDE (gpa, cgpa, no_of_subjects_reappear) FROM unpivot_wide_attempts
