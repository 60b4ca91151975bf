SELECT cohort_id, label AS token, count(*) AS cells, count(DISTINCT sheet_id) AS sheets,
    upper(replace(label, ' ', '')) IN ($passing, $failing) AS repairable
FROM grade_cells
WHERE upper(label) NOT IN ($blanks, $passing, $failing)
GROUP BY cohort_id, label
