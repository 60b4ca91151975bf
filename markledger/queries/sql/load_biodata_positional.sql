-- biodata := positional_biodata
SELECT bio_id[1] AS file_id, bio_id[2]::INT AS row_idx, cohort_id, id AS register_no,
    if(id IS NULL, 'Unknown', gender) AS gender, if(id IS NULL, 'Unknown', "strict") AS community
FROM (SELECT *, nullif(regexp_replace(upper(register_no), '\.0\z', ''), '')
    AS id FROM biodata_readings)
