-- The cohorts that state their current semester.
SELECT cohort_id, current_semester FROM cohorts WHERE current_semester <> 0
