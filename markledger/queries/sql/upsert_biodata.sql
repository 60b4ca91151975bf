SELECT cohort_id, register_no, bio_id, gender, fuzzy AS community
FROM biodata_readings
WHERE register_no <> ''
QUALIFY bio_id = max(bio_id) OVER (PARTITION BY cohort_id, register_no)
