SELECT * EXCLUDE (bio_id) FROM upsert_biodata
