-- entries := uploaded_attempts
SELECT * FROM student_overall
