-- entries := landed_attempts
SELECT * FROM student_overall
