"""Key columns shared by the tables in this library."""

COHORT_KEY = ("cohort_id",)

# Register numbers are reused across cohorts, so they are unique only within a cohort.
STUDENT_KEY = (*COHORT_KEY, "register_no")

STUDENT_SEMESTER_KEY = (*STUDENT_KEY, "semester")

# Identifies a subject that a student must pass, across all exam sittings.
ENROLMENT_KEY = (*STUDENT_SEMESTER_KEY, "subject_code")

SITTING_KEY = (*ENROLMENT_KEY, "exam_session")
