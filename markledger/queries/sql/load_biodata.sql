-- biodata := uploaded_biodata
SELECT * FROM clean_biodata
