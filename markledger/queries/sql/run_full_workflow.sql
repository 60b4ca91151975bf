-- entries := ready_attempts
SELECT * FROM class_performance
